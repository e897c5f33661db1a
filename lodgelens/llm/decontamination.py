"""Benchmark decontamination by spaced seeds.

A mask picks some token positions and ignores the others, so texts that differ in the
ignored places share its hash. Documents are searched for the masked hashes of the
benchmark; around each hit the tokens are compared, substitutions allowed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.storage import stored
from lodgelens.llm.tokens import token_hashes

#: Token positions that count (1) and that may differ (0).
MASKS = ("1110111", "11010111", "1101100101", "1010110011")
#: An item too short for every mask is known by all its tokens, with the mask of its length.
WHOLE = tuple("1" * n for n in range(1, min(map(len, MASKS))))
#: Items of up to this many tokens are also known by 4 tokens in a row: the masks alone miss
#: some of their copies in which a fifth of the tokens differ.
SHORT = 16
#: Bits of the filter that says which hashes can be the benchmark's, whatever its size.
FILTER_BITS = 1 << 24


def seeds(tokens: np.ndarray, mask: str, number: int) -> np.ndarray:
    """The masked hash at each position from which the mask fits."""
    n = max(0, len(tokens) - len(mask) + 1)
    found = np.full(n, number, np.uint64)
    for at in (i for i, kept in enumerate(mask) if kept == "1"):
        found = (found ^ tokens[at:at + n]) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(32)
    return found


def _masks_for(n_tokens: int) -> list[int]:
    """The numbers of the masks, among MASKS and then WHOLE, that an item of this length is known by."""
    if n_tokens > len(WHOLE):
        return [*range(len(MASKS)), *([len(MASKS) + 3] if n_tokens <= SHORT else [])]
    return [len(MASKS) + n_tokens - 1] if n_tokens else []


def _slots(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    bits = np.uint64(FILTER_BITS - 1)
    return hashes & bits, (hashes >> np.uint64(40)) & bits


def _benchmark_seeds(items: DataFrame, item_id: str, text: str) -> DataFrame:
    """(item, mask, seed, at): each masked hash of each item, its mask's number and its place."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            of, hashes = token_hashes(b.column(1))
            bounds = np.searchsorted(of, np.arange(b.num_rows + 1))
            for i, item in enumerate(b.column(0)):
                tokens = hashes[bounds[i]:bounds[i + 1]]
                hits = [(s, at, k) for k in _masks_for(len(tokens))
                        for at, s in enumerate(seeds(tokens, (MASKS + WHOLE)[k], k).view(np.int64).tolist())]
                if hits:
                    yield pa.RecordBatch.from_pydict({
                        "item": pa.array([item.as_py()] * len(hits), pa.int64()), "mask": pa.array([k for _, _, k in hits], pa.int32()),
                        "seed": pa.array([h for h, _, _ in hits], pa.int64()), "at": pa.array([a for _, a, _ in hits], pa.int32())})

    return items.select(F.col(item_id).cast("long"), text).mapInArrow(found, "item bigint, mask int, seed bigint, at int")


def _item_tokens(items: DataFrame, item_id: str, text: str) -> DataFrame:
    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        of, hashes = token_hashes(texts)
        bounds = np.searchsorted(of, np.arange(len(texts) + 1))
        return pa.array([hashes[s:e].tobytes() for s, e in zip(bounds[:-1], bounds[1:])], pa.binary())

    return items.select(F.col(item_id).cast("long").alias("item"), packed(F.col(text)).alias("item_tokens"))


def _filter(known: DataFrame) -> np.ndarray:
    """A bitmap of FILTER_BITS bits in which both slots of every seed are set.

    Spark folds the slots to at most FILTER_BITS / 32 words, so what reaches the driver
    and the tasks is bounded however large the benchmark grows; a full filter only lets
    more hashes through to the exact join.
    """
    slots = known.select(F.explode(F.array(
        F.col("seed").bitwiseAND(FILTER_BITS - 1),
        F.shiftrightunsigned("seed", 40).bitwiseAND(FILTER_BITS - 1))).alias("slot"))
    words = slots.groupBy(F.shiftright("slot", 5).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("slot").bitwiseAND(31).cast("int"))).alias("bits"))
    table = words.toArrow()
    bitmap = np.zeros(FILTER_BITS // 32, np.uint32)
    bitmap[table["word"].to_numpy()] = table["bits"].to_numpy().astype(np.uint32)
    return np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(bool)


def _passages(docs: DataFrame, doc_id: str, text: str, known: DataFrame, margin: int) -> DataFrame:
    """The passages of documents around possible hits: (doc, start, tokens, hits)."""
    packed = docs.sparkSession.sparkContext.broadcast(np.packbits(_filter(known)))
    used = sorted(r["mask"] for r in known.select("mask").distinct().collect())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = np.unpackbits(packed.value).view(bool)
        for whole in batches:
            for first in range(0, whole.num_rows, 512):
                b = whole.slice(first, 512)
                of, tokens = token_hashes(b.column(1))
                bounds = np.searchsorted(of, np.arange(b.num_rows + 1))
                places, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
                for k in used:
                    mask = (MASKS + WHOLE)[k]
                    s = seeds(tokens, mask, k)
                    one, two = _slots(s)
                    at = np.flatnonzero(bitmap[one])
                    at = at[bitmap[two[at]]]
                    at = at[of[at] == of[at + len(mask) - 1]]
                    places.append(at)
                    hashes.append(s[at])
                place, found = np.concatenate(places), np.concatenate(hashes).view(np.int64)
                order = np.argsort(place, kind="stable")
                place, found = place[order], found[order]
                if not len(place):
                    continue
                apart = (np.diff(place) > margin) | (np.diff(of[place]) > 0)
                cuts = np.concatenate(([0], np.flatnonzero(apart) + 1, [len(place)]))
                rows: dict[str, list] = {"doc": [], "start": [], "tokens": [], "hits": []}
                for s, e in zip(cuts[:-1], cuts[1:]):
                    doc = of[place[s]]
                    low = max(bounds[doc], place[s] - margin)
                    high = min(bounds[doc + 1], place[e - 1] + margin + len(MASKS[-1]))
                    rows["doc"].append(b.column(0)[int(doc)].as_py())
                    rows["start"].append(int(low - bounds[doc]))
                    rows["tokens"].append(tokens[low:high].tobytes())
                    rows["hits"].append([{"seed": h, "at": p} for h, p in
                                         zip(found[s:e].tolist(), (place[s:e] - low).tolist())])
                yield pa.RecordBatch.from_pydict(rows, schema=pa.schema([
                    ("doc", pa.int64()), ("start", pa.int64()), ("tokens", pa.binary()),
                    ("hits", pa.list_(pa.struct([("seed", pa.int64()), ("at", pa.int64())])))]))

    return docs.select(F.col(doc_id).cast("long"), text).mapInArrow(
        search, "doc bigint, start bigint, tokens binary, hits array<struct<seed: bigint, at: bigint>>")


def _overlap(window: int, similarity: float):
    """A function that finds the overlap of a passage and an item laid against each other."""
    kind = "struct<from: bigint, tokens: bigint, equal: bigint>"

    @F.arrow_udf(kind)
    def overlap(passages: pa.Array, items: pa.Array, shifts: pa.Array) -> pa.Array:
        out = []
        for p, i, shift in zip(passages, items, shifts):
            a, b, shift = (np.frombuffer(p.as_py(), np.uint64), np.frombuffer(i.as_py(), np.uint64), shift.as_py())
            low, high = max(0, shift), min(len(a), len(b) + shift)
            same = np.concatenate(([0], np.cumsum(a[low:high] == b[low - shift:high - shift])))
            wide = min(window, len(b))
            in_window = same[wide:] - same[:-wide]
            good = np.flatnonzero(in_window >= similarity * wide)
            if len(good):
                runs = np.split(good, np.flatnonzero(np.diff(good) > 1) + 1)
                longest = max(runs, key=len)
                s, e = int(longest[0]), int(longest[-1]) + wide
                out.append({"from": low + s, "tokens": e - s, "equal": int(same[e] - same[s])})
            else:
                out.append(None)
        return pa.array(out, pa.struct([("from", pa.int64()), ("tokens", pa.int64()), ("equal", pa.int64())]))

    return overlap


def _compared(passages: DataFrame, known: DataFrame, tokens: DataFrame, window: int, similarity: float) -> DataFrame:
    """Passages laid against the items of ``known`` whose seeds they hold, where they overlap."""
    hits = passages.select("passage", F.explode("hits").alias("hit")).select("passage", "hit.seed", "hit.at")
    shifts = (hits.join(known.select("item", "seed", F.col("at").alias("item_at")), "seed")
                  .select("passage", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct())
    return (shifts.join(passages.drop("hits"), "passage").join(tokens, "item")
                  .withColumn("overlap", _overlap(window, similarity)("tokens", "item_tokens", "shift"))
                  .where("overlap IS NOT NULL"))


def _seeds_and_passages(docs: DataFrame, items: DataFrame, doc_id: str, item_id: str, text: str,
                        window: int) -> tuple[DataFrame, DataFrame]:
    known = stored(_benchmark_seeds(items.where(F.col(item_id).isNotNull()), item_id, text), "benchmark")
    return known, stored(_passages(docs.where(F.col(doc_id).isNotNull()), doc_id, text, known, window).withColumn(
        "passage", F.monotonically_increasing_id()), "passages")


def benchmark_overlaps(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id",
                       text: str = "text", window: int = 20, similarity: float = 0.8) -> DataFrame:
    """Passages that documents share with benchmark items, up to substituted tokens.

    Returns (doc_id, item_id, start, n_tokens, n_equal), one row per document and item:
    the longest stretch, from token ``start`` of the document, in which windows of
    ``window`` tokens (the whole item, if it is shorter) agree in ``similarity`` of their
    places. Items of fewer than 7 tokens are found where all their tokens stand in a row.
    NULL texts share nothing. Ids are integers; rows with a NULL id can't be named and are
    left out.
    """
    known, passages = _seeds_and_passages(docs, items, doc_id, item_id, text, window)
    compared = _compared(passages, known, _item_tokens(items, item_id, text), window, similarity)
    best = F.max(F.struct(F.col("overlap.tokens").alias("n_tokens"), F.col("overlap.equal").alias("n_equal"),
                          (F.col("start") + F.col("overlap.from")).alias("start")))
    return (compared.groupBy("doc", "item").agg(best.alias("best"))
                    .select(F.col("doc").alias(doc_id), F.col("item").alias(item_id), "best.start", "best.n_tokens",
                            "best.n_equal"))


def contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id",
                 text: str = "text", window: int = 20, similarity: float = 0.8) -> DataFrame:
    """The ids (doc_id) of documents that share a passage with any benchmark item.

    The same documents as in ``benchmark_overlaps``, without a row for each item: every
    seed first stands for one item only, and documents found that way are done. So a
    passage that many documents and items share isn't compared for every pair of them.
    """
    known, passages = _seeds_and_passages(docs, items, doc_id, item_id, text, window)
    tokens = _item_tokens(items, item_id, text)
    one = known.groupBy("seed").agg(F.min(F.struct("item", "at")).alias("first")).select("seed", "first.*")
    found = stored(_compared(passages, one, tokens, window, similarity).select("doc").distinct(), "contaminated")
    others = _compared(passages.join(found, "doc", "left_anti"), known, tokens, window, similarity)
    return found.union(others.select("doc").distinct()).withColumnRenamed("doc", doc_id)


def drop_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id",
                      text: str = "text") -> DataFrame:
    """The rows of ``docs`` that share no passage with the benchmark.

    Documents and items are told apart by a hash of their text, so that those with a NULL
    id are searched too.
    """
    key = F.xxhash64(text)
    found = contaminated(docs.select(key.alias(doc_id), text), items.select(key.alias(item_id), text).distinct(),
                         doc_id, item_id, text).select(F.col(doc_id).alias("_key"))
    return docs.join(stored(found, "contaminated"), key == F.col("_key"), "left_anti").select(*docs.columns)
