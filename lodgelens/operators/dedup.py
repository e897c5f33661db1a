"""Collapsing repeated deliveries and snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order_by: str) -> DataFrame:
    """Keep, per key, the row with the greatest ``order_by``.

    Rows that tie on ``order_by`` within a key must be identical (as repeated
    deliveries are). Each column is taken with ``max_by(column, order_by)``:
    an aggregate, so map-side partial aggregation collapses a hot key inside
    each task before the shuffle, and for fixed-width columns the buffers fit
    Spark's hash aggregation instead of a sort. Column order and types are kept.
    """
    others = [c for c in df.columns if c not in keys and c != order_by]
    aggs = [F.max(order_by).alias(order_by)] + [F.max_by(c, order_by).alias(c) for c in others]
    return df.groupBy(*keys).agg(*aggs).select(*df.columns)


def one_row_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key, for inputs whose rows sharing a key are identical copies.

    A full-row ``distinct`` is then the same as keeping one row per key, and
    plans as a hash aggregate keyed on the row (no per-column buffers, no
    sort); copies collapse map-side before the shuffle.
    """
    return df.distinct()
