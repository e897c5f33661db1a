"""Scores of texts under a byte-level language model: prediction by partial matching.

A table holds byte contexts with the bytes seen after each. A byte that a context has
seen is coded there; else the context escapes to its shorter one, in which the bytes
already ruled out are excluded. The table is learned from part of the corpus and then
fixed, so texts are scored independently of each other. It grows with the corpus; only
the most frequent byte sequences, one for each hash slot, are sent to all tasks, and the
others are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.storage import stored

#: Bytes of context.
ORDER = 5
#: Sequences sent to all tasks, at most; a prime, as a sequence's slot is its remainder.
SLOTS = 4_194_301
#: Up to this depth contexts are few at any corpus size, and each is asked for very often.
SHALLOW = 2
#: Bytes of text worked on at a time; longer texts are taken in pieces.
BLOCK = 1 << 19
#: Texts turned into Python strings at a time.
SLICE = 256
END, SPACE = 0x0A, 0x20


def _classes() -> np.ndarray:
    """A-Z in lower case and every white space a space."""
    out = np.arange(256, dtype=np.uint8)
    out[ord("A"):ord("Z") + 1] += 32
    out[0x09:0x0E] = SPACE
    return out


CLASSES = _classes()


def normalised(texts: list[str | None]) -> np.ndarray:
    """The bytes that the model sees: each text's words, one space apart, and an end mark.

    A line break marks the end, as no word can hold one.
    """
    encoded = [(t or "").encode() for t in texts]
    data = CLASSES[np.frombuffer(b"\n".join(encoded) + b"\n", np.uint8)]
    data[np.cumsum([len(t) + 1 for t in encoded]) - 1] = END
    after = np.append(data[1:], END)
    data = data[(data != SPACE) | ((after != SPACE) & (after != END))]
    before = np.concatenate(([END], data[:-1]))
    return data[(data != SPACE) | (before != END)]


def _blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text, gram) of all bytes in blocks: the number of the byte's text in ``texts``, and its sequence."""
    waiting, size, first = [], 0, 0
    for at in range(0, len(texts), SLICE):
        for i, text in enumerate(texts.slice(at, SLICE).to_pylist(), at):
            waiting.append(text)
            size += len(text or "")
            if size < BLOCK and i < len(texts) - 1:
                continue
            data = normalised(waiting)
            of = first
            for start in range(0, len(data), BLOCK):
                # A piece is read with the bytes before it, on which its first sequences depend.
                known = min(start, ORDER)
                piece = data[start - known:start + BLOCK]
                ends = piece[known:] == END
                yield of + np.cumsum(ends) - ends, _grams(piece)[known:]
                of += int(ends.sum())
            waiting, size, first = [], 0, i + 1


def before(data: np.ndarray, depth: int) -> Iterator[np.ndarray]:
    """The byte before each one, the one before that and so on; end marks before its text."""
    last = np.zeros(0, np.uint8)
    for k in range(1, depth + 1):
        found = np.concatenate((np.full(min(k, len(data)), END, np.uint8), data[:-k]))
        last = np.where(last == END, END, found).astype(np.uint8) if k > 1 else found
        yield last


def _grams(data: np.ndarray) -> np.ndarray:
    """Each byte with the ORDER bytes before it, the byte itself lowest, as one number."""
    out = data.astype(np.int64)
    for k, earlier in enumerate(before(data, ORDER), 1):
        out |= earlier.astype(np.int64) << (8 * k)
    return out


def _merged(grams: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct sequences of several arrays in order, and the sum of each one's counts."""
    found = np.concatenate(grams)
    order = np.argsort(found, kind="stable")
    found = found[order]
    firsts = np.flatnonzero(np.diff(found, prepend=-1))
    return found[firsts], np.add.reduceat(np.concatenate(counts)[order], firsts)


def count_grams(blocks: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct sequences of all blocks in order, and how often each occurs.

    Blocks wait until they hold as many sequences as are merged already, so that each
    sequence is merged a few times only, however many blocks there are.
    """
    grams, counts, waiting = [np.empty(0, np.int64)], [np.empty(0, np.int64)], 0
    for block in blocks:
        new, n = np.unique(block, return_counts=True)
        grams.append(new)
        counts.append(n)
        waiting += len(new)
        if waiting > max(len(grams[0]), BLOCK):
            merged, sums = _merged(grams, counts)
            grams, counts, waiting = [merged], [sums], 0
    return _merged(grams, counts) if waiting else (grams[0], counts[0])


def count_contexts(docs: DataFrame, text: str = "text") -> DataFrame:
    """(gram, n): how often each byte follows each context of ORDER bytes in all of ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, counts = count_grams(found for b in batches for _, found in _blocks(b.column(0)))
        for at in range(0, len(grams), 1 << 16):
            yield pa.RecordBatch.from_pydict({"gram": grams[at:at + (1 << 16)], "n": counts[at:at + (1 << 16)]})

    return (docs.select(text).mapInArrow(count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n")))


@dataclass
class Model:
    """``contexts`` has one row (depth, context, total, seen, escape) per context kept.

    seen maps each byte seen after the context to its count, and escape is the log10 of
    what the chance of any other byte in the shorter context is multiplied by. ``quotients``
    and ``log10`` hold the most frequent sequence of each slot, or -1, and its score. A
    slot is the remainder of its sequence by SLOTS, so the quotient tells which one it is.
    """

    contexts: DataFrame
    quotients: np.ndarray
    log10: np.ndarray


def _low_bytes(value: Column, n: Column) -> Column:
    return value.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), (8 * n).cast("int")) - 1)


def _chance(n: Column, total: Column) -> Column:
    return F.log10((2 * n - 1) / (2 * total))


def _with_escapes(contexts: DataFrame) -> DataFrame:
    """Add ``escape``: the chance of a new byte over what the shorter context leaves for such bytes."""
    def parents(of: DataFrame) -> DataFrame:
        return of.select((F.col("depth") + 1).alias("depth"), F.col("context").alias("shorter"),
                         F.col("total").alias("_total"), F.col("seen").alias("_seen"))

    taken = F.aggregate(F.map_keys("seen"), F.lit(0).cast("long"), lambda sum_, b: sum_ + 2 * F.col("_seen")[b] - 1)
    left = F.when(F.col("depth") == 0, 1 - F.size("seen") / 256).otherwise((2 * F.col("_total") - taken) / (2 * F.col("_total")))
    escape = F.log10(F.size("seen") / (2 * F.col("total")) / left)
    children = contexts.withColumn("shorter", _low_bytes(F.col("context"), F.greatest(F.col("depth") - 1, F.lit(0))))
    few = children.where(F.col("depth") <= SHALLOW + 1).join(
        F.broadcast(parents(contexts.where(F.col("depth") <= SHALLOW))), ["depth", "shorter"], "left")
    many = children.where(F.col("depth") > SHALLOW + 1).join(
        parents(contexts.where(F.col("depth") > SHALLOW)), ["depth", "shorter"])
    return few.unionByName(many).select("depth", "context", "total", "seen", escape.alias("escape"))


def train(docs: DataFrame, text: str = "text", least_count: int = 5) -> Model:
    """Learn the model from all texts of ``docs``.

    A context is kept if it was seen ``least_count`` times, whatever the size of the
    corpus. Without texts every byte is equally likely.
    """
    grams = stored(count_contexts(docs, text), "contexts")
    depths = F.explode(F.sequence(F.lit(0), F.lit(ORDER))).alias("depth")
    counted = (grams.select(depths, "gram", "n")
                    .groupBy("depth", _low_bytes(F.col("gram"), F.col("depth") + 1).alias("gram")).agg(F.sum("n").alias("n"))
                    .groupBy("depth", F.shiftright("gram", 8).alias("context"))
                    .agg(F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct(
                        F.col("gram").bitwiseAND(255), "n"))).alias("seen"))
                    .where((F.col("total") >= least_count) | (F.col("depth") == 0)))
    contexts = stored(_with_escapes(stored(counted, "contexts")), "contexts")
    longest = (contexts.where(F.col("depth") == ORDER).select("context", "total", F.explode("seen").alias("next", "n"))
                       .select((F.col("context") * 256 + F.col("next")).alias("gram"), "n", "total"))
    top = (longest.groupBy((F.col("gram") % SLOTS).alias("slot")).agg(F.max(F.struct("n", "gram", "total")).alias("top"))
                  .select("slot", "top.gram", _chance(F.col("top.n"), F.col("top.total")).alias("log10")).toArrow())
    known, log10 = np.full(SLOTS, -1, np.int32), np.zeros(SLOTS, np.float32)
    known[top["slot"].to_numpy()] = top["gram"].to_numpy() // SLOTS
    log10[top["slot"].to_numpy()] = top["log10"].to_numpy()
    return Model(contexts, known, log10)


def score_grams(grams: DataFrame, model: Model) -> DataFrame:
    """(gram, score): the log10 probability of the lowest byte of each distinct ``gram`` after the others.

    That is the chance in the longest context that has seen the byte, and the escapes of
    all longer ones.
    """
    depths = F.explode(F.sequence(F.lit(0), F.lit(ORDER))).alias("depth")
    asked = grams.select("gram", depths).withColumn("context", _low_bytes(F.shiftright("gram", 8), F.col("depth")))
    shallow, n = F.col("depth") <= SHALLOW, F.col("seen")[F.col("gram").bitwiseAND(255)]
    found = (asked.where(shallow).join(F.broadcast(model.contexts.where(shallow)), ["depth", "context"], "left")
                  .unionByName(asked.where(~shallow).join(model.contexts.where(~shallow), ["depth", "context"]))
                  .select("gram", "depth", _chance(n, F.col("total")).alias("chance"),
                          F.when(n.isNull(), F.col("escape")).alias("escape")))
    return found.groupBy("gram").agg((
        F.coalesce(F.max_by("chance", F.when(F.col("chance").isNotNull(), F.col("depth"))), F.lit(-np.log10(256)))
        + F.coalesce(F.sum("escape"), F.lit(0.0))).alias("score"))


def add_score(docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``score`` (double): the log10 probability of each text, its end included.

    NULL and blank texts are scored as an end mark alone. Ids are integers; rows may share
    an id or have none, as each is known by its id and a hash of its text. A column of
    this name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.quotients, model.log10))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, log10 = shared.value
        for b in batches:
            keys = b.select(["doc", "hash"])
            yield pa.RecordBatch.from_arrays([*keys.columns, pa.nulls(len(keys), pa.int64()), pa.array(np.zeros(len(keys))),
                                              pa.array(np.ones(len(keys), np.int64))], names)
            for of, grams in _blocks(b["text"]):
                quotient = grams // SLOTS  # with the next line over twice as fast as divmod
                slot = grams - quotient * SLOTS
                found = known[slot] == quotient
                first, last = int(of[0]), int(of[-1]) + 1
                sums = np.bincount(of[found] - first, log10[slot[found]], last - first)
                yield from rows(keys.slice(first, last - first), pa.nulls(last - first, pa.int64()), pa.array(sums))
                of, grams = pa.array(of[~found]), pa.array(grams[~found])
                for at in range(0, len(of), 1 << 16):
                    part = grams.slice(at, 1 << 16)
                    yield from rows(keys.take(of.slice(at, 1 << 16)), part, pa.nulls(len(part), pa.float64()))

    names = ["doc", "hash", "gram", "score", "copies"]

    def rows(keys: pa.RecordBatch, grams: pa.Array, scores: pa.Array) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([*keys.columns, grams, scores, pa.array(np.zeros(len(keys), np.int64))], names)

    looked = stored(docs.select(F.col(doc_id).cast("long").alias("doc"), F.xxhash64(text).alias("hash"), F.col(text).alias("text"))
                    .mapInArrow(look_up, "doc long, hash long, gram long, score double, copies long"), "scores")
    missed = looked.where("gram IS NOT NULL").select("doc", "hash", "gram")
    rest = missed.join(score_grams(missed.select("gram").distinct(), model), "gram").select(
        "doc", "hash", "score", F.lit(0).cast("long").alias("copies"))
    # Equal rows add up under one key, each with the same score.
    scores = (looked.where("gram IS NULL").drop("gram").unionByName(rest)
                    .groupBy(F.col("doc").alias("_doc"), F.col("hash").alias("_hash"))
                    .agg((F.sum("score") / F.sum("copies")).alias("_score")))
    return (docs.join(scores, F.col(doc_id).eqNullSafe(F.col("_doc")) & (F.xxhash64(text) == F.col("_hash")))
                .withColumn("score", F.col("_score")).drop("_doc", "_hash", "_score"))
