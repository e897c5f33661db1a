"""Near-duplicate documents by SimHash fingerprints and an inverted index on their bytes.

Fingerprints of 8 bytes that differ in at most 4 bits agree in at least 4 byte
positions. The index lists fingerprints by the values they hold at chosen triples of
positions, such that any 4 agreeing positions include a triple; so every pair that can
reach the count meets in a list, and hardly any other pair does. Pairs in a list are
counted on their shared positional bytes and then verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.components import connected_components
from lodgelens.llm.storage import stored

BYTES = 8
#: Fingerprints compared at a time with those not yet linked.
BLOCK = 1 << 20


def fingerprint(text: str | None, shingle: int = 4) -> bytes:
    """The 64-bit SimHash of a text, big-endian.

    Words are runs of non-white-space with A-Z in lower case; each run of ``shingle``
    words (all words, if there are fewer) is hashed by XXH64 with seed 42, repeats
    included. A bit is set if it is set in over half of the hashes. No words: zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return bytes(BYTES)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], 42) for s, e in
                       zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())], ">u8")
    ones = np.zeros(8 * BYTES, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, BYTES)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return np.packbits(2 * ones > len(hashes)).tobytes()


def add_fingerprint(docs: DataFrame, text: str = "text", shingle: int = 4) -> DataFrame:
    """Add ``fingerprint`` (16 lower-case hex digits); a column of this name is replaced."""
    @F.arrow_udf("string")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(t.as_py(), shingle).hex() for t in texts), pa.string())

    return docs.withColumn("fingerprint", hashed(F.col(text)))


def position_triples() -> list[tuple[int, int, int]]:
    """The 20 triples of 8 positions of which any 4 positions contain at least one.

    Positions fall into three classes around a circle; a triple lies in one class, or
    has two positions in a class and one in the next.
    """
    classes = [p % 3 for p in range(BYTES)]

    def chosen(triple: tuple[int, int, int]) -> bool:
        c = sorted(classes[p] for p in triple)
        return c in ([0, 0, 0], [1, 1, 1], [2, 2, 2], [0, 0, 1], [1, 1, 2], [0, 2, 2])

    return [t for t in combinations(range(BYTES), 3) if chosen(t)]


def _linked(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join the fingerprints of one list as all its verified pairs would.

    Each step compares one fingerprint with those not yet reached, so a dense group of
    near copies is used up in a few steps and gives one link per member.
    """
    links, left = [], values
    least = BYTES - max_bits
    while len(left) > 1:
        todo, left = [left[0]], left[1:]
        while todo and len(left):
            one = todo.pop()
            near = np.zeros(len(left), bool)
            for at in range(0, len(left), BLOCK):
                differ = left[at:at + BLOCK] ^ one
                shared = (differ.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
                near[at:at + BLOCK] = (shared >= least) & (np.bitwise_count(differ) <= max_bits)
            found = left[near].tolist()
            links += [(int(one), f) for f in found]
            todo += [np.uint64(f) for f in found]
            left = left[~near]
    return links


def _link_lists(max_bits: int):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
        pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], schema=schema)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest_keys, rest_values = np.empty(0, np.int64), np.empty(0, np.uint64)
        waiting: list[np.ndarray] = []

        def lists(keys: np.ndarray, values: np.ndarray) -> list[tuple[int, int]]:
            cuts = np.flatnonzero(np.diff(keys)) + 1
            bounds = np.concatenate(([0], cuts, [len(keys)]))
            links: list[tuple[int, int]] = []
            for i in np.flatnonzero(np.diff(bounds) > 1):
                links += _linked(values[bounds[i]:bounds[i + 1]], max_bits)
            return links

        # A list may go on in the next batch, so the last one always waits.
        for b in batches:
            keys = b.column("list").to_numpy()
            values = b.column("value").to_numpy().view(np.uint64)
            if not len(keys):
                continue
            if len(rest_keys) and keys[-1] == rest_keys[0]:
                waiting.append(values)
                continue
            last = int(np.searchsorted(keys, keys[-1]))
            gathered = [rest_values, *waiting]
            old = np.concatenate(gathered)
            first_key = rest_keys[0] if len(rest_keys) else keys[0]
            links = lists(np.concatenate((np.full(len(old), first_key), keys[:last])),
                          np.concatenate((old, values[:last])))
            rest_keys, rest_values, waiting = keys[last:last + 1], values[last:], []
            if links:
                yield batch(links)
        if len(rest_keys):
            yield batch(_linked(np.concatenate((rest_values, *waiting)), max_bits))

    return link


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                          shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Return (``id_column``, fingerprint, component_id) for every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_bits`` (up to 4)
    bits; ``component_id`` is the smallest id reachable over links. NULL, empty and
    blank texts all have fingerprint zero and are linked like any other. Ids are
    integers; rows with a NULL id keep a row and take part in their group without
    naming it. Equal fingerprints are indexed once, however many documents share one.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("the index holds all pairs of up to 4 differing bits")
    prints = stored(add_fingerprint(docs.select(id_column, text), text, shingle).select(
        F.col(id_column), "fingerprint"), "fingerprints")
    high, low = (F.conv(F.substring("fingerprint", at, 8), 16, 10).cast("long") for at in (1, 9))
    value = F.shiftleft(high, 32).bitwiseOR(low)
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(id_column).alias("first"))
                            .withColumn("value", value), "fingerprints")
    byte = [F.shiftrightunsigned("value", 8 * p).bitwiseAND(255) for p in range(BYTES)]
    keys = [F.lit(k << 24).bitwiseOR(F.shiftleft(byte[x], 16)).bitwiseOR(F.shiftleft(byte[y], 8))
            .bitwiseOR(byte[z]) for k, (x, y, z) in enumerate(position_triples())]
    index = (distinct.select("value", F.explode(F.array(*keys)).alias("list"))
                     .repartition("list").sortWithinPartitions("list"))
    groups = connected_components(index.mapInArrow(_link_lists(max_bits), "a bigint, b bigint"))
    members = stored(distinct.join(groups.withColumnRenamed("node", "value"), "value", "left").select(
        "fingerprint", "first", F.coalesce("component", "value").alias("component")), "fingerprints")
    named = members.groupBy("component").agg(F.min("first").alias("component_id"))
    return (prints.join(members.join(named, "component").select("fingerprint", "component_id"), "fingerprint")
                  .select(id_column, "fingerprint", "component_id"))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                         shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Keep the row of the smallest id in each near-duplicate group, with all its columns.

    Rows without an id count as the last ones: one of them stays only if its group has no
    row with an id. Rows that share an id stay or go together.
    """
    if not docs.where(F.col(id_column).isNull()).isEmpty():
        last = docs.agg(F.coalesce(F.max(id_column), F.lit(0))).first()[0]
        named = F.coalesce(F.col(id_column).cast("long"), F.monotonically_increasing_id() + last + 1)
        # Stored, so that every later pass sees the same new ids.
        numbered = stored(docs.withColumn("_number", named), "numbered")
        return drop_near_duplicates(numbered, "_number", text, shingle, max_bits).drop("_number")
    groups = near_duplicate_groups(docs, id_column, text, shingle, max_bits)
    first = groups.where(F.col("component_id").eqNullSafe(F.col(id_column))).select(id_column)
    return docs.join(first, docs[id_column].eqNullSafe(first[id_column]), "left_semi")
