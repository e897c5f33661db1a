"""Repeated byte strings of a given length, found with a partitioned suffix array.

Any window of LENGTH bytes has an anchor: its piece of PIECE bytes with the lowest
hash, so equal windows have equal anchors at equal places. Neighbouring windows with
one anchor are read as one suffix. Suffixes whose anchor stands only once in the corpus
can't repeat and are left out. The others are range-partitioned by their leading bytes
with sampled splitters, sorted in their buckets by multikey quicksort and compared with
their neighbours, across bucket boundaries too. Where differing suffixes share an
anchor, they are cut to the windows whose hash repeats, and what is left is compared the
same way: first whole, then, where it still differs, window by window. The hashes are
counted in partitions by their leading bits, so no task needs to know all of them.
"""

from __future__ import annotations

import bisect
import functools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.storage import stored

PIECE = 32
#: Bytes of text worked on at a time; positions in a block fit the low bits of a hash.
BLOCK, PLACE_BITS = 1 << 21, 24
#: Size of the filter of anchors that repeat, in bits, whatever the size of the corpus.
FILTER_BITS = 1 << 27
#: About how many suffixes are read to choose the splitters of the buckets.
SAMPLE = 1 << 16
#: Suffixes whose windows are hashed together.
PACK = 1 << 12


def _piece_hashes(data: np.ndarray, size: int = PIECE) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes (a power of two) from each position; zeros follow the data."""
    out, width, factor = np.concatenate((data, np.zeros(size, np.uint8))).astype(np.uint64) + np.uint64(1), 1, 0x9E3779B97F4A7C15
    while width < size:
        out = out[:-width] * np.uint64(factor) + out[width:]
        width, factor = 2 * width, factor * factor % (1 << 64)
    out = (out ^ (out >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (out ^ (out >> np.uint64(29)))[:len(data)]


def anchored_windows(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, number, anchor hash) of each run of windows with one anchor."""
    hashes = _piece_hashes(data)
    places = np.uint64((1 << PLACE_BITS) - 1)
    lowest, width, reach = (hashes & ~places) | np.arange(len(data), dtype=np.uint64), 1, length - PIECE + 1
    while 2 * width <= reach:
        lowest, width = np.minimum(lowest[:-width], lowest[width:]), 2 * width
    if width < reach:
        lowest = np.minimum(lowest[:-(reach - width)], lowest[reach - width:])
    anchors = (lowest & places).astype(np.int64)[:len(data) - length + 1]
    starts = np.flatnonzero(np.diff(anchors, prepend=-1))
    return starts, np.diff(np.append(starts, len(anchors))), hashes[anchors[starts]].view(np.int64)


def _runs(batch: pa.RecordBatch, length: int) -> Iterator[tuple[int, int, np.ndarray, tuple]]:
    """(document, offset, bytes, runs of windows) for each text, long ones in blocks."""
    for doc, text in zip(batch.column(0), batch.column(1)):
        data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
        for offset in range(0, len(data) - length + 1, BLOCK):
            block = data[offset:offset + BLOCK + length - 1]
            yield doc.as_py(), offset, block, anchored_windows(block, length)


def _anchor_filter(anchors: DataFrame) -> tuple[np.ndarray, int]:
    """A bitmap with two bits set for each anchor, and the sum of ``n``.

    The bitmap's size is fixed, a full one lets all through.
    """
    slot = F.explode(F.array(F.col("anchor").bitwiseAND(FILTER_BITS - 1),
                             F.shiftrightunsigned("anchor", 37).bitwiseAND(FILTER_BITS - 1))).alias("slot")
    bit = F.call_function("shiftleft", F.lit(1), F.col("slot").bitwiseAND(31).cast("int"))
    words = anchors.select(slot, "n").groupBy(F.shiftright("slot", 5).cast("int").alias("word")).agg(
        F.bit_or(bit).alias("bits"), F.sum("n").alias("n")).toArrow()
    bitmap = np.zeros(FILTER_BITS // 32, np.uint32)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint32)
    return bitmap, int(words["n"].to_numpy().sum()) // 2


def _may_hold(bitmap: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    known = np.ones(len(anchors), bool)
    for slot in (anchors & (FILTER_BITS - 1), (anchors.view(np.uint64) >> np.uint64(37)).astype(np.int64) & (FILTER_BITS - 1)):
        known &= (bitmap[slot >> 5] >> (slot & 31).astype(np.uint32)) & 1 == 1
    return known


def _single_windows(numbers: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each window of joined suffixes: its row, its place in the row, and in the joined bytes."""
    sizes = numbers + length - 1
    rows = np.repeat(np.arange(len(numbers)), numbers)
    inside = np.arange(len(rows)) - np.repeat(np.cumsum(numbers) - numbers, numbers)
    return rows, inside, (np.cumsum(sizes) - sizes)[rows] + inside


def _window_hashes(places: np.ndarray, whole: bytes, length: int) -> np.ndarray:
    size = 1 << (length.bit_length() - 1)
    pieces = _piece_hashes(np.frombuffer(whole, np.uint8), size)
    # Two pieces that overlap cover the window.
    return pieces[places] * np.uint64(0x9E3779B97F4A7C15) + pieces[places + length - size]


def sort_ties(order: np.ndarray, tied: np.ndarray, columns: Iterable[Callable[[np.ndarray], np.ndarray]]) -> None:
    """Sort rows that tie by further columns, in place.

    ``tied`` says whether a row of ``order`` equals the one before it so far. A column gives
    the values of rows; it is only asked for those that still tie.
    """
    for column in columns:
        open_ = np.flatnonzero(tied | np.append(tied[1:], False))
        if not len(open_):
            break
        rows, group = order[open_], np.cumsum(~tied[open_])
        values = column(rows)
        ranked = np.lexsort((values, group))
        order[open_], values = rows[ranked], values[ranked]
        tied[open_[1:]] &= values[1:] == values[:-1]


#: Masks for the first 0 to 8 bytes of a word.
LEADING = np.array([(1 << 64) - (1 << 64 - 8 * i) for i in range(9)], np.uint64)


def _words(strings: pa.LargeBinaryArray) -> tuple[np.ndarray, Callable[[int, np.ndarray], np.ndarray]]:
    """The lengths of all strings but the last, and a function that reads eight bytes of some from a place on as a number.

    Zeros follow a string. The last one has eight bytes or more, so that no word ends behind
    the buffer. Words are read from it when needed, as a table of them would take its size again.
    """
    _, bounds, data = strings.buffers()
    bounds = np.frombuffer(bounds, np.int64)[strings.offset:strings.offset + len(strings) + 1]
    begins, lengths = bounds[:-2], np.diff(bounds[:-1])
    words = np.ndarray(int(bounds[-1]) - 7, ">u8", data, strides=(1,))

    def word(at: int, rows: np.ndarray) -> np.ndarray:
        found = words[np.minimum(begins[rows] + at, len(words) - 1)].astype(np.uint64)
        return found & LEADING[np.clip(lengths[rows] - at, 0, 8)]

    return lengths, word


SUFFIX = "doc bigint, start bigint, number bigint, anchor bigint, suffix binary"
SORTED = "doc bigint, start bigint, number bigint, anchor bigint, later boolean, edge boolean, suffix binary"


def bucket_numbers(splitters: list[tuple[bytes, int, int]], suffixes: list[bytes], docs: np.ndarray,
                   starts: np.ndarray) -> np.ndarray:
    """How many of the sorted splitters (suffix, document, start) each suffix is not below."""
    def leading(strings: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join([s[:8] for s in strings]), ">u8").astype(np.uint64)

    known, words = leading([s for s, *_ in splitters]), leading(suffixes)
    numbers, above = np.searchsorted(known, words, "left"), np.searchsorted(known, words, "right")
    for i in np.flatnonzero(numbers < above).tolist():
        numbers[i] = bisect.bisect_right(splitters, (suffixes[i], int(docs[i]), int(starts[i])), numbers[i], above[i])
    return numbers.astype(np.int32)


def in_buckets(source: DataFrame, cut: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], total: int,
               bucket_rows: int) -> DataFrame:
    """The suffixes that ``cut`` makes of ``source``, range-partitioned in buckets of about ``bucket_rows``.

    The splitters come from a sample of the suffixes, of which there are about ``total``.
    Equal suffixes are ordered by document and start, which are part of the range key, so
    a string that a large share of documents holds is spread over several buckets.
    """
    share = min(1.0, SAMPLE / max(total, 1))
    of_source = min(1.0, 16 * share)  # a sixteenth of the suffixes of more rows, so that long texts don't weigh much

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chance = np.random.default_rng(1)
        for b in cut(batches):
            yield b.select(["suffix", "doc", "start"]).filter(pa.array(chance.random(b.num_rows) < share / of_source))

    some = source.sample(of_source, seed=1) if of_source < 1 else source
    found = some.mapInArrow(sampled, "suffix binary, doc bigint, start bigint").toArrow()
    keys = sorted(zip(*(c.to_pylist() for c in found.columns)))
    buckets = max(1, round(len(keys) / share / bucket_rows))
    splitters = source.sparkSession.sparkContext.broadcast([keys[i * len(keys) // buckets] for i in range(1, buckets)])

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in cut(batches):
            yield b.append_column("bucket", pa.array(bucket_numbers(
                splitters.value, b["suffix"].to_pylist(), b["doc"].to_numpy(), b["start"].to_numpy())))

    return source.mapInArrow(numbered, f"{SUFFIX}, bucket int").repartitionById(buckets, "bucket").drop("bucket")


def _sort_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort one bucket and mark suffixes equal to the one before them.

    The first and last suffix are marked as edges, to be compared with other buckets.
    """
    found = [b for b in batches if b.num_rows]
    if not found:
        return
    docs, starts, numbers, anchors = (np.concatenate([b[c].to_numpy() for b in found])
                                      for c in ("doc", "start", "number", "anchor"))
    suffixes = pa.concat_arrays([*(b["suffix"].cast(pa.large_binary()) for b in found), pa.array([bytes(8)], pa.large_binary())])
    found.clear()
    lengths, word = _words(suffixes)
    order, later = np.arange(len(docs)), np.arange(len(docs)) > 0
    sort_ties(order, later, [*(functools.partial(word, at) for at in range(0, int(lengths.max()), 8)), lengths.__getitem__])
    sort_ties(order, later.copy(), [docs.__getitem__, starts.__getitem__])
    edge = np.zeros(len(order), bool)
    edge[[0, -1]] = True
    for at in range(0, len(order), 1 << 14):
        part = slice(at, at + (1 << 14))
        rows = order[part]
        yield pa.RecordBatch.from_pydict({
            "doc": docs[rows], "start": starts[rows], "number": numbers[rows], "anchor": anchors[rows],
            "later": later[part], "edge": edge[part],
            "suffix": suffixes.take(pa.array(rows, mask=later[part] & ~edge[part])).cast(pa.binary())})


def sorted_suffixes(buckets: DataFrame, only_later: bool = False) -> DataFrame:
    """Add ``later`` to range-partitioned suffixes: does an equal suffix stand earlier?

    With ``only_later`` the other suffixes are not kept.
    """
    ranked = buckets.mapInArrow(_sort_bucket, SORTED)
    ranked = stored(ranked.where("later OR edge") if only_later else ranked, "suffixes", compression="zstd")
    edges = ranked.where("edge")
    first = edges.groupBy("suffix").agg(F.min(F.struct("doc", "start")).alias("first"))
    # Two rows a bucket at most, so their number is bounded by that of partitions.
    behind = (edges.join(first, "suffix").where(F.struct("doc", "start") != F.col("first"))
                   .select("doc", "start", F.lit(True).alias("behind")))
    return (ranked.join(F.broadcast(behind), ["doc", "start"], "left")
                  .withColumn("later", F.col("later") | F.coalesce("behind", F.lit(False))).drop("edge", "behind"))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the suffixes of about PACK rows to one row."""
    some: list[pa.RecordBatch] = []

    def pack() -> pa.RecordBatch:
        table = pa.Table.from_batches(some)
        some.clear()
        return pa.RecordBatch.from_pydict({c: [table[c].to_numpy().tobytes()] for c in ("doc", "start", "number")} | {
            "suffix": [b"".join(table["suffix"].to_pylist())], "windows": [int(table["number"].to_numpy().sum())]})

    for b in batches:
        for at in range(0, b.num_rows, PACK):
            some.append(b.slice(at, PACK))
            if sum(part.num_rows for part in some) >= PACK:
                yield pack()
    if some:
        yield pack()


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each hash of a partition a byte that says whether it stands there twice."""
    table = pa.Table.from_batches(batches) if (batches := [b for b in batches if b.num_rows]) else None
    if table is None:
        return
    lists = table["hashes"].to_pylist()
    hashes = np.frombuffer(b"".join(lists), np.uint32)
    order = np.argsort(hashes)
    same = np.flatnonzero(np.diff(hashes[order]) == 0)
    twice = np.zeros(len(hashes), np.uint8)
    twice[order[same]] = twice[order[same + 1]] = 1
    ends = np.cumsum([len(x) // 4 for x in lists])[:-1]
    yield pa.RecordBatch.from_pydict({"pack": table["pack"].to_numpy(), "part": table["part"].to_numpy(),
                                      "twice": [part.tobytes() for part in np.split(twice, ends)]})


def repeating_parts(suffixes: DataFrame, length: int, part_windows: int) -> DataFrame:
    """The suffixes cut to their windows whose hash stands in another place too.

    Hashes are partitioned by their leading bits, about ``part_windows`` in each partition
    whatever the size of the corpus, so 32 further bits tell them apart but for one in some
    thousands. A pack sends a hash once, so a frequent window doesn't fill a partition.
    """
    packs = stored(suffixes.select("doc", "start", "number", "suffix").mapInArrow(
        _packed, "doc binary, start binary, number binary, suffix binary, windows bigint").withColumn(
        "pack", F.monotonically_increasing_id()), "packs", compression="zstd")
    parts = (packs.agg(F.sum("windows")).first()[0] or 0) // part_windows + 1
    bounds = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)

    def windows_of(row: dict) -> tuple[np.ndarray, ...]:
        rows, inside, places = _single_windows(np.frombuffer(row["number"], np.int64), length)
        return rows, inside, places, _window_hashes(places, row["suffix"], length)

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(b.num_rows):
                row = b.slice(i, 1).to_pylist()[0]
                seen = np.unique(windows_of(row)[-1])
                yield pa.RecordBatch.from_pydict({
                    "pack": np.full(parts, row["pack"]), "part": np.arange(parts, dtype=np.int32),
                    "hashes": [x.astype(np.uint32).tobytes() for x in np.split(seen, np.searchsorted(seen, bounds))]})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(b.num_rows):
                row = b.slice(i, 1).to_pylist()[0]
                rows, inside, places, found = windows_of(row)
                _, which, n = np.unique(found, return_inverse=True, return_counts=True)
                twice = np.frombuffer(b"".join([x["twice"] for x in row["found"]]), np.uint8)
                some = np.flatnonzero(((n > 1) | (twice > 0))[which])
                first = np.flatnonzero((np.diff(some, prepend=-2) > 1) | (np.diff(rows[some], prepend=-1) > 0))
                numbers, some = np.diff(np.append(first, len(some))), some[first]
                yield pa.RecordBatch.from_pydict({
                    "doc": np.frombuffer(row["doc"], np.int64)[rows[some]],
                    "start": np.frombuffer(row["start"], np.int64)[rows[some]] + inside[some],
                    "number": numbers, "anchor": np.zeros(len(some), np.int64),  # of no more use
                    "suffix": pa.array([row["suffix"][p:p + n + length - 1] for p, n in zip(
                        places[some].tolist(), numbers.tolist())], pa.binary())})

    twice = (packs.select("pack", "number", "suffix").mapInArrow(hashes, "pack bigint, part int, hashes binary")
                  .repartitionById(parts, "part").mapInArrow(_repeats, "pack bigint, part int, twice binary")
                  .groupBy("pack").agg(F.sort_array(F.collect_list(F.struct("part", "twice"))).alias("found")))
    return stored(packs.join(twice, "pack").mapInArrow(cut, SUFFIX), "parts", compression="zstd")


def repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 100,
                   bucket_rows: int = 1 << 18) -> DataFrame:
    """(doc_id, spans): the byte spans [start, end) covered by strings that also start earlier.

    Strings have ``length`` bytes; earlier means in a document of smaller id or before it
    in the same one, overlaps included. Spans are as long as possible. Ids are unique
    integers; rows with a NULL id are left out. Documents without spans have no row.
    A task sorts about ``bucket_rows`` suffixes of at most 168 bytes (for 100-byte
    strings); more text gives more buckets.
    """
    if length < 2 * PIECE:
        raise ValueError(f"length must be at least {2 * PIECE} bytes")
    named = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("doc"), text)
    spark = docs.sparkSession

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for first in range(0, b.num_rows, 256):
                found = [runs[2] for *_, runs in _runs(b.slice(first, 256), length)]
                seen, n = np.unique(np.concatenate(found) if found else np.empty(0, np.int64), return_counts=True)
                yield pa.RecordBatch.from_pydict({"anchor": seen, "n": n})

    repeated = (named.mapInArrow(anchors, "anchor bigint, n bigint").groupBy("anchor").agg(F.sum("n").alias("n"))
                     .where("n > 1"))
    bitmap, total = _anchor_filter(repeated)
    known = spark.sparkContext.broadcast(bitmap)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for first in range(0, b.num_rows, 256):
                rows: dict[str, list] = {k: [] for k in ("doc", "start", "number", "anchor")}
                suffixes: list[bytes] = []
                for doc, offset, data, (starts, numbers, found) in _runs(b.slice(first, 256), length):
                    some = _may_hold(known.value, found)
                    starts, numbers, whole = starts[some], numbers[some], data.tobytes()
                    suffixes += [whole[s:e] for s, e in zip(starts.tolist(), (starts + numbers + length - 1).tolist())]
                    rows["doc"].append(np.full(len(starts), doc, np.int64))
                    rows["start"].append(starts + offset)
                    rows["number"].append(numbers)
                    rows["anchor"].append(found[some])
                if suffixes:
                    yield pa.RecordBatch.from_pydict({k: np.concatenate(v) for k, v in rows.items()} | {
                        "suffix": pa.array(suffixes, pa.binary())})

    ranked = sorted_suffixes(in_buckets(named, candidates, total, bucket_rows))
    first = ranked.where(~F.col("later"))
    shared = spark.sparkContext.broadcast(
        _anchor_filter(first.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"))[0])

    def sharing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The suffixes whose anchor differing suffixes share, a bounded number at a time."""
        for whole in batches:
            for at in range(0, whole.num_rows, 4096):
                b = whole.slice(at, 4096)
                b = b.filter(pa.array(_may_hold(shared.value, b.column("anchor").to_numpy())))
                if b.num_rows:
                    yield b

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                b = whole.slice(at, 1024)
                joined = b"".join(b["suffix"].to_pylist())
                rows, inside, places = _single_windows(b["number"].to_numpy(), length)
                yield pa.RecordBatch.from_pydict({
                    "doc": b["doc"].to_numpy()[rows], "start": b["start"].to_numpy()[rows] + inside,
                    "number": np.ones(len(rows), np.int64), "anchor": np.zeros(len(rows), np.int64),
                    "suffix": pa.array([joined[p:p + length] for p in places.tolist()], pa.binary())})

    first = first.select("doc", "start", "number", "anchor", "suffix").mapInArrow(sharing, SUFFIX)
    parts = repeating_parts(first, length, 8 * bucket_rows)
    cut = sorted_suffixes(in_buckets(parts, iter, parts.count(), bucket_rows))
    parts = repeating_parts(cut.where(~F.col("later")), length, 8 * bucket_rows)
    total = parts.agg(F.sum("number")).first()[0] or 0
    single = sorted_suffixes(in_buckets(parts, windows, total, bucket_rows), only_later=True)

    @F.arrow_udf("array<struct<start: bigint, end: bigint>>")
    def merged(lists: pa.Array) -> pa.Array:
        starts, numbers = (c.to_numpy(zero_copy_only=False) for c in lists.flatten().flatten())
        row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
        base = row << 32  # keeps documents apart; a text has fewer bytes
        reach = np.maximum.accumulate(base + starts + numbers + length - 1)
        first = np.flatnonzero(np.append(True, (base + starts)[1:] > reach[:-1])[:len(row)])
        last = np.append(first[1:], len(row))[:len(first)] - 1
        spans = pa.StructArray.from_arrays([pa.array(starts[first]), pa.array(reach[last] - base[last])], ["start", "end"])
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(row[first], np.arange(len(lists) + 1)), pa.int32()), spans)

    later = functools.reduce(DataFrame.unionByName, [
        found.where("later").select("doc", "start", "number") for found in (ranked, cut, single)])
    return (later.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("start", "number"))).alias("found"))
                 .select(F.col("doc").alias(doc_id), merged("found").alias("spans")))
