"""Thin relational building blocks: projections, null filters, joins and counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Remove columns; a name that is not there is ignored."""
    return df.drop(*names)


def select_columns(df: DataFrame, *names: str, **renames: str) -> DataFrame:
    """Project ``names`` in order, then ``renames`` as ``new=old``."""
    cols = [F.col(n) for n in names] + [F.col(old).alias(new) for new, old in renames.items()]
    return df.select(*cols)


def require_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop rows where any named column is NULL (empty strings stay).

    Written as ``IS NOT NULL`` predicates, which reach the Parquet scan as
    pushed filters.
    """
    cond = None
    for n in names:
        c = F.col(n).isNotNull()
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def join_using(left: DataFrame, right: DataFrame, key: str | list[str],
               how: str = "inner") -> DataFrame:
    """Equi-join on shared column names, keeping one copy of the key."""
    return left.join(right, key, how)


def join_on(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
            how: str = "inner") -> DataFrame:
    """Equi-join ``left[left_key] == right[right_key]`` and drop the right key."""
    renamed = right.withColumnRenamed(right_key, "_right_key")
    return left.join(renamed, F.col(left_key) == F.col("_right_key"), how).drop("_right_key")


def count_rows(df: DataFrame, keys: list[str], out: str = "rows") -> DataFrame:
    """Rows per group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def count_non_null(df: DataFrame, keys: list[str], c: Column | str, out: str = "n") -> DataFrame:
    """Rows per group where ``c`` is not NULL, whatever its value."""
    c = F.col(c) if isinstance(c, str) else c
    return df.groupBy(*keys).agg(F.count(c).alias(out))


def count_where(df: DataFrame, keys: list[str], cond: Column, out: str = "n") -> DataFrame:
    """Rows per group where ``cond`` is true; a group with none gives 0."""
    return df.groupBy(*keys).agg(F.count_if(cond).alias(out))


def union(parts: list[DataFrame]) -> DataFrame:
    """All rows of several tables, with columns matched by name."""
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def spread(df: DataFrame) -> DataFrame:
    """Spread ``df`` over all cores when its scan yields fewer tasks than that.

    Large inputs arrive in many file splits and are left alone; a small input
    held in one file split would otherwise run a CPU-heavy step in one task.
    Round-robin placement does not depend on the data, so repeated rows or
    keys cannot pile up in one task (Spark sorts each input partition first,
    which keeps the placement the same when a task is retried).
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
