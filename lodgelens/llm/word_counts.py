"""A smoothed unigram score of texts, the baseline for language models.

Word counts cover the whole training part. The most frequent word of each hash slot is
sent to all tasks, a table of fixed size that answers nearly all look-ups; the other
words are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.storage import stored
from lodgelens.llm.tokens import WORD_CLASSES, token_hashes

SLOTS = 1 << 20
#: Stands for the end of a text.
END_TOKEN = 0
SLICE = 1024


def _count(docs: DataFrame, text: str) -> DataFrame:
    """(word, n) over all texts: 64-bit hashes of words, and one end per text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for first in range(0, b.num_rows, SLICE):
                texts = b.column(0).slice(first, SLICE)
                words, n = np.unique(token_hashes(texts, WORD_CLASSES)[1].view(np.int64), return_counts=True)
                yield pa.RecordBatch.from_pydict({"word": np.append(words, END_TOKEN), "n": np.append(n, len(texts))})

    return docs.select(text).mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def add_unigram_score(docs: DataFrame, training: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return (doc_id, text_hash, n_tokens, n_known, train_tokens, base_score) for every document.

    Tokens are the words of a text, A-Z in lower case, and its end. A token seen c times
    among the N training tokens, V of them distinct, scores
    log10((c + 0.1) / (N + 0.1 (V + 1))); n_known counts tokens with c > 0. A NULL text
    is an end alone. Ids are integers; rows may share an id or have none, as each is known
    by its id and ``text_hash``. Equal rows give one.
    """
    counts = stored(_count(training, text), "words")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    whole = total + 0.1 * (distinct + 1)
    slots = (counts.groupBy(F.col("word").bitwiseAND(SLOTS - 1).alias("slot"))
                   .agg(F.max(F.struct("n", "word")).alias("top")).select("slot", "top.word", "top.n").toArrow())
    words, seen = np.full(SLOTS, -1, np.int64), np.zeros(SLOTS, np.int64)
    words[slots["slot"].to_numpy()] = slots["word"].to_numpy()
    seen[slots["slot"].to_numpy()] = slots["n"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast((words, seen))
    schema = "doc bigint, hash bigint, word bigint, n bigint, known bigint, score double"

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top, times = shared.value
        for whole_batch in batches:
            for first in range(0, whole_batch.num_rows, SLICE):
                b = whole_batch.slice(first, SLICE)
                n = b.num_rows
                of, hashes = token_hashes(b["text"], WORD_CLASSES)
                of = np.concatenate((of, np.arange(n)))
                tokens = np.concatenate((hashes.view(np.int64), np.full(n, END_TOKEN)))
                slot = tokens & (SLOTS - 1)
                found = top[slot] == tokens
                c = times[slot]
                # An empty slot says that no training word falls there.
                sure = found | (c == 0)
                c = np.where(found, c, 0)[sure]
                at = of[sure]
                yield pa.RecordBatch.from_pydict({
                    "doc": b["doc"], "hash": b["hash"], "word": pa.nulls(n, pa.int64()), "n": np.bincount(at, minlength=n),
                    "known": np.bincount(at[c > 0], minlength=n),
                    "score": np.bincount(at, np.log10((c + 0.1) / whole), n)})
                rest, rows = len(tokens) - len(c), pa.array(of[~sure])
                yield pa.RecordBatch.from_pydict({
                    "doc": b["doc"].take(rows), "hash": b["hash"].take(rows), "word": tokens[~sure], "n": np.ones(rest, np.int64),
                    "known": pa.nulls(rest, pa.int64()), "score": pa.nulls(rest, pa.float64())})

    looked = stored(docs.select(F.col(doc_id).cast("long").alias("doc"), F.xxhash64(text).alias("hash"), F.col(text).alias("text"))
                    .mapInArrow(look_up, schema), "words")
    known = F.coalesce(F.col("c"), F.lit(0))
    rest = (looked.where("word IS NOT NULL").groupBy("doc", "hash", "word").agg(F.sum("n").alias("n"))
                  .join(counts.select("word", F.col("n").alias("c")), "word", "left")
                  .select("doc", "hash", F.lit(0).alias("copies"), "n", F.when(known > 0, F.col("n")).otherwise(0).alias("known"),
                          (F.col("n") * F.log10((known + 0.1) / whole)).alias("score")))
    once = looked.where("word IS NULL").select("doc", "hash", F.lit(1).alias("copies"), "n", "known", "score")
    # Equal rows add up under one key, each with the same counts.
    of_one = {c: F.sum(c) / F.sum("copies") for c in ("n", "known", "score")}
    return once.unionByName(rest).groupBy(F.col("doc").alias(doc_id), F.col("hash").alias("text_hash")).agg(
        of_one["n"].cast("long").alias("n_tokens"), of_one["known"].cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), of_one["score"].alias("base_score"))
