"""Repair of chat transcripts whose turns don't alternate.

A sound conversation has an optional system turn and then pairs of a user and an
assistant turn. Each conversation is aligned with the alternating role strings of all
lengths by a banded edit distance, and the cheapest edits become its audit: one letter
for each turn kept (K), given another role (R), deleted (D) or inserted (I).

Turns are taken by ``turn`` (NULL first), then role and text; a NULL role or text counts
as one space, rows with a NULL ``conv_id`` are one conversation, and further columns are
left out. A conversation passes through one task as a sorted stream. Faults and positions
come from Spark's windows, which spill; Python holds some ten bytes a turn, never its texts.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

BLANKS = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, KEEP_TRUNCATED = 1, 2, 5, 5
#: Turns aligned at once; longer conversations are cut into pieces that are joined by the role between them.
PIECE = 500
FAR = 1 << 40
ROLES = {"u": "user", "a": "assistant"}


def _costs(piece: str, last: str, limit: int) -> np.ndarray:
    """Edit distances of every end of ``piece`` to the alternating strings that end in ``last``.

    ``costs[i, d + limit // DELETE]`` belongs to ``piece[i:]`` and the string with ``d``
    roles more than that has turns. All lengths share one table, as shorter strings are
    ends of longer ones. It holds the diagonals that ``limit`` can reach.
    """
    n, more = len(piece), np.arange(-(limit // DELETE), limit // INSERT + 1)
    costs = np.empty((n + 1, len(more)), np.int64)
    costs[n] = np.where(more >= 0, INSERT * more, FAR)
    for i in range(n - 1, -1, -1):
        best = np.append(costs[i + 1, 1:], FAR) + DELETE
        if piece[i] != "d":
            ends_alike = (more + n - i) % 2 == 1
            other_role = ends_alike != (piece[i].lower() == last) if piece[i].lower() in "ua" else True
            best = np.minimum(best, costs[i + 1] + REROLE * other_role + KEEP_TRUNCATED * piece[i].isupper())
        costs[i] = np.minimum.accumulate(best - INSERT * more) + INSERT * more
    return costs


def _trace(piece: str, last: str, costs: np.ndarray, i: int, column: int, zero: int) -> str:
    """The first in ASCII order of the cheapest edits from one cell of ``costs``."""
    edits, n = [], len(piece)
    while i < n or column > zero:
        here = costs[i, column]
        if i < n and column + 1 < costs.shape[1] and costs[i + 1, column + 1] + DELETE == here:
            edits.append("D")
            i, column = i + 1, column + 1
        elif column > 0 and costs[i, column - 1] + INSERT == here:
            edits.append("I")
            column -= 1
        else:
            wanted = last if (column - zero + n - i) % 2 else "ua"[last == "u"]
            edits.append("K" if piece[i].lower() == wanted else "R")
            i += 1
    return "".join(edits)


def _edits(piece: str, start: str, last: str, costs: np.ndarray, limit: int) -> tuple[int, str]:
    """Cheapest edits that lead from role ``start`` ('' for none yet) to role ``last``."""
    n, zero, found = len(piece), limit // DELETE, []

    def ends(i: int, before: str, spent: int) -> None:
        # Columns whose string may follow the role before it; the empty string only if nothing changes.
        length = np.arange(costs.shape[1]) - zero + n - i
        fits = (length % 2 == 0) == (last == ("u" if before == "u" else "a"))
        fits &= (length > 0) | ((length == 0) & (before == last))
        found.extend((spent + int(costs[i, c]), i, int(c)) for c in np.flatnonzero(fits & (costs[i] + spent <= limit)))

    ends(0, start, 0)
    if not start:
        for i in range(min(n, limit // DELETE + 1)):
            if piece[i] in "sS":
                ends(i + 1, "s", DELETE * i + KEEP_TRUNCATED * (piece[i] == "S"))
    least = min(found, default=(FAR,))[0]
    audits = (("D" * (i - 1) + "K" if i else "") + _trace(piece, last, costs, i, c, zero)
              for cost, i, c in found if cost == least)
    return least, min(audits, default="")


def _moves(piece: str, starts: tuple[str, ...], ends: tuple[str, ...]) -> dict[tuple[str, str], tuple[int, str]]:
    """Cheapest edits of ``piece`` for each role before it and each role at its end."""
    n, moves = len(piece), {}
    for last in ends:
        if last in ("u", "a"):
            limit = 16
            while True:  # a band of twice the width until no start needs more than it allows
                costs = _costs(piece, last, limit)
                found = {(start, last): _edits(piece, start, last, costs, limit) for start in starts}
                if all(cost <= limit for cost, _ in found.values()):
                    break
                limit *= 2
            moves |= found
        elif last in starts:
            moves[last, last] = DELETE * n, "D" * n
        if last == "s" and "" in starts:
            kept = [(DELETE * (n - 1) + KEEP_TRUNCATED * (c == "S"), "D" * i + "K" + "D" * (n - i - 1))
                    for i, c in enumerate(piece) if c in "sS"]
            if kept:
                moves["", "s"] = min(kept)
    return moves


@functools.lru_cache(100_000)
def cheapest_edits(codes: str) -> tuple[int, str]:
    """Cost and audit of a conversation given by one letter a turn.

    ``s``, ``u``, ``a`` and ``x`` are the roles system, user, assistant and any other, in
    upper case if the text breaks off, and ``d`` is a turn that must go. Among equally
    cheap audits the first in ASCII order is returned.
    """
    rest = {"": (0, ""), "a": (0, "")}
    for at in range((len(codes) - 1) // PIECE * PIECE, -1, -PIECE):
        starts = ("", "s", "u", "a") if at else ("",)
        now: dict[str, tuple[int, str]] = {}
        for (start, end), (cost, audit) in _moves(codes[at:at + PIECE], starts, tuple(rest)).items():
            whole = cost + rest[end][0], audit + rest[end][1]
            now[start] = min(now.get(start, whole), whole)
        rest = now
    return rest[""]


@F.pandas_udf(StructType([StructField("cost", LongType()), StructField("audit", StringType())]))
def _audit(codes: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([cheapest_edits(c) for c in codes], columns=["cost", "audit"])


def _plain(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"))


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults and the cheapest repair.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` count
    turns by their first fault (no text, role and text of an earlier turn, no final
    ``.``, ``!`` or ``?``); ``illegal`` counts neighbours whose roles may not follow each
    other. ``cost`` and ``audit`` are as in :func:`cheapest_edits`.
    """
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    conversation = Window.partitionBy("conv_id").orderBy(*order)
    same_turns = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    text, initial = F.rtrim("text", F.lit(BLANKS)), F.substring("role", 1, 1)
    fault = (F.when(text == "", "blank").when(F.row_number().over(same_turns) > 1, "duplicate")
             .when(~F.right(text, F.lit(1)).isin(".", "!", "?"), "truncated"))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    rows = (_plain(turns).repartition("conv_id").withColumn("fault", fault)
            .withColumn("place", F.row_number().over(conversation))
            .withColumn("pair", F.concat(F.lag(initial).over(conversation), initial))
            .withColumn("new_turn", ~F.col("turn").eqNullSafe(F.lag("turn").over(conversation)))
            .select("conv_id", "turn", "fault", "place", "pair", "new_turn",
                    F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper(letter))
                    .otherwise(letter).alias("code")))
    count = {f: F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")}
    turns_seen = F.count_if(F.col("turn").isNotNull() & F.col("new_turn"))
    found = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - turns_seen, F.lit(0)).cast("long").alias("gaps"), *count.values(),
        F.count_if(~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
        F.array_sort(F.collect_list(F.struct("place", "code"))).alias("codes"))
    repaired = found.withColumn("repair", _audit(F.array_join("codes.code", "")))
    return repaired.select("conv_id", "gaps", *count, "illegal", "repair.cost", "repair.audit")


def _with_audits(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of each conversation in order, behind a row with its audit."""
    both = _plain(turns).withColumn("audit", F.lit(None).cast("string")).unionByName(
        audits.select("conv_id", "audit"), allowMissingColumns=True)
    return both.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "role", "text")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """``(conv_id, place, role, text, edit)`` of every turn that its conversation's audit leaves."""
    conv_id, audit, at, place, system = None, "", 0, 0, 0

    def role() -> str:
        return "user" if (place - system) % 2 == 0 else "assistant"

    def inserted() -> Iterator[tuple]:
        nonlocal at, place
        while audit[at:at + 1] == "I":
            yield conv_id, place, role(), "", "I"
            at, place = at + 1, place + 1

    for batch in batches:
        for key, new_audit, old_role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            yield from inserted()
            if new_audit is not None:
                conv_id, audit, at, place = key, new_audit, 0, 0
                system = (len(audit) - audit.count("D")) % 2
                continue
            edit, at = audit[at], at + 1
            if edit != "D":
                yield conv_id, place, old_role if edit == "K" else role(), text, edit
                place += 1
    yield from inserted()


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns that are left or new, numbered from 0 by ``place``, with their ``edit``.

    ``audits`` is the result of :func:`audit_conversations` on the same turns; store it
    first, so that it is not computed again. Inserted turns have an empty text.
    """
    ids = turns.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "place", "role", "text", "edit"]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        size = 0
        for row in _repaired(batches):
            rows.append(row)
            size += 50 + len(row[3])
            if size > 4_000_000:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)

    result = StructType.fromDDL(f"conv_id {ids}, place long, role string, text string, edit string")
    schema = to_arrow_schema(result)
    return _with_audits(turns, audits).mapInArrow(repair, result)


def repaired_digests(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation: ``role:text`` of its turns, joined by newlines.

    Conversations of which no turn is left have no row.
    """
    ids = turns.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        state = None
        for conv_id, place, role, text, _ in _repaired(batches):
            if place == 0:
                if state:
                    done.append((current, state.hexdigest()))
                current, state = conv_id, hashlib.sha256()
            state.update(("\n" if place else "").encode() + f"{role}:{text}".encode())
            if len(done) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["conv_id", "repaired_sha256"])
                done = []
        if state:
            done.append((current, state.hexdigest()))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["conv_id", "repaired_sha256"])

    return _with_audits(turns, audits).mapInArrow(digest, f"conv_id {ids}, repaired_sha256 string")
