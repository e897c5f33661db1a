"""Repeated passages by content-defined chunks.

A gear hash rolls over the bytes of each text; a chunk ends where the hash is lowest
among its neighbours. Cuts depend on nearby bytes alone, so text that is inserted
moves later chunks without changing them, and a repeated passage has the same chunks
wherever it stands. Chunks are compared by digest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.storage import stored

#: A cut has the lowest hash among this many bytes on either side.
REACH = 24


def _gears() -> np.ndarray:
    """One fixed pseudo-random 32-bit number per byte value."""
    return np.array([xxhash.xxh32_intdigest(bytes([b])) for b in range(256)], np.uint32)


GEARS = _gears()


def cuts(data: bytes) -> np.ndarray:
    """Where chunks end, the last at the end of the text; none for an empty text.

    The hash shifts by two bits a byte, so it holds the latest 16 bytes.
    """
    if not data:
        return np.empty(0, np.int64)
    rolled = GEARS[np.frombuffer(data, np.uint8)]
    for step in (1, 2, 4, 8):
        before = rolled[:-step] << np.uint32(2 * step)
        rolled = rolled.copy()
        rolled[step:] += before
    edge = np.full(REACH, np.iinfo(np.uint32).max, np.uint32)
    lowest, width = np.concatenate((edge, rolled, edge)), 1
    while 2 * width <= REACH:
        lowest, width = np.minimum(lowest[:-width], lowest[width:]), 2 * width
    lowest = np.minimum(lowest[:len(lowest) - (REACH - width)], lowest[REACH - width:])
    n = len(rolled)
    lowest_before, lowest_after = lowest[:n], lowest[REACH + 1:REACH + 1 + n]
    ends = np.flatnonzero((rolled < lowest_before) & (rolled < lowest_after)) + 1
    return ends if len(ends) and ends[-1] == n else np.append(ends, n)


def _chunks(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(doc, start, length, high, low): every chunk with its 128-bit digest."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_128_digest
        for whole in batches:
            for first in range(0, whole.num_rows, 512):
                b = whole.slice(first, 512)
                ids, starts, lengths, digests = [], [], [], []
                for i, t in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                    data = (t or "").encode()
                    ends = cuts(data)
                    begins = np.concatenate(([0], ends))[:-1]
                    digests += [digest(data[s:e]) for s, e in zip(begins.tolist(), ends.tolist())]
                    ids.append(np.full(len(ends), i, np.int64))
                    starts.append(begins)
                    lengths.append(ends - begins)
                pairs = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_pydict({
                    "doc": np.concatenate(ids), "start": np.concatenate(starts).astype(np.int64),
                    "length": np.concatenate(lengths).astype(np.int64), "high": pairs[:, 0].copy(), "low": pairs[:, 1].copy()})

    return docs.select(F.col(doc_id).cast("long"), text).mapInArrow(
        cut, "doc bigint, start bigint, length bigint, high bigint, low bigint")


def repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_bytes: int = 64) -> DataFrame:
    """(doc_id, spans): the byte spans [start, end) of each text that repeat earlier text.

    A chunk is repeated if an equal one stands earlier: in a document of smaller id, or
    before it in its own. Adjacent repeated chunks form a span, which counts from
    ``least_bytes`` on, so single common phrases stay. Ids are unique integers; rows with
    a NULL id are left out. Documents without spans have no row.
    """
    chunks = _chunks(docs.where(F.col(doc_id).isNotNull()), doc_id, text)
    first = F.min(F.struct("doc", "start")).alias("first")
    repeated = stored(chunks.groupBy("high", "low").agg(first, F.count("*").alias("n")).where("n > 1").drop("n"), "chunks")
    later = (chunks.join(repeated, ["high", "low"]).where(F.struct("doc", "start") != F.col("first"))
                   .groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("start", "length"))).alias("chunks")))

    @F.arrow_udf("array<struct<start: bigint, end: bigint>>")
    def joined(lists: pa.Array) -> pa.Array:
        out = []
        for chunks in lists.to_pylist():
            spans: list[dict] = []
            for c in chunks:
                if spans and spans[-1]["end"] == c["start"]:
                    spans[-1]["end"] += c["length"]
                else:
                    spans.append({"start": c["start"], "end": c["start"] + c["length"]})
            out.append([s for s in spans if s["end"] - s["start"] >= least_bytes])
        return pa.array(out, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))

    return later.select(F.col("doc").alias(doc_id), joined("chunks").alias("spans")).where(F.size("spans") > 0)


def cut_spans(docs: DataFrame, spans: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``spans`` and ``kept``: the text's UTF-8 bytes without them.

    Rows without spans, and NULL ids, keep all bytes; a NULL text has none. Columns of
    these names are replaced.
    """
    @F.arrow_udf("binary")
    def cut(texts: pa.Array, removed: pa.Array) -> pa.Array:
        out = []
        for t, spans in zip(texts, removed):
            data, at, parts = (t.as_py() or "").encode(), 0, []
            for s in spans.as_py() or []:
                parts.append(data[at:s["start"]])
                at = s["end"]
            out.append(b"".join([*parts, data[at:]]))
        return pa.array(out, pa.binary())

    own = docs.drop("spans", "kept")
    return own.join(spans.select(doc_id, "spans"), doc_id, "left").withColumn("kept", cut(F.col(text), F.col("spans")))
