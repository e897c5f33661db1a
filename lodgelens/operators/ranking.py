"""Ranking within groups, top-k per group, and global ordering.

``rank_within`` numbers every row of every group without gathering a group
into one task, so one street holding a third of all listings still spreads
over the whole cluster. ``top_per_group`` keeps the first k rows per group
with a map-side partial limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lodgelens.session import shared_dir


def ordering(score: str, tiebreak: str, descending: bool = True) -> list[Column]:
    """Score descending with NULLs last (or ascending), then the tiebreak ascending."""
    first = F.col(score).desc_nulls_last() if descending else F.col(score).asc_nulls_last()
    return [first, F.col(tiebreak).asc_nulls_last()]


def rank_within(df: DataFrame, group: str, score: str, tiebreak: str,
                out: str = "position", descending: bool = True,
                partitions: int | None = None, materialize: bool = True) -> DataFrame:
    """Add a 1-based ``out`` numbering the rows of each ``group`` in score order.

    Equal to ``row_number()`` over ``partitionBy(group).orderBy(score, tiebreak)``
    but skew-proof:

    1. Range-partition all rows on (group, score, tiebreak). The range bounds are
       sampled, so a very large group is cut across several partitions.
    2. Number rows within (partition, group): bounded by a partition's size.
    3. Only the first group of a partition can continue from earlier partitions,
       because partitions hold contiguous key ranges. A cumulative count over the
       per-(partition, group) row counts gives that carry: at most one non-zero
       carry per partition, so the carry table is bounded by the partition count
       and is broadcast by construction.

    ``tiebreak`` should be unique so that the numbering is deterministic.

    The partitioned rows are checkpointed with their partition number, and steps 2
    and 3 both read them from there: range bounds are sampled anew each time a plan
    runs, so two partitionings of the same rows can differ. Sampling also runs the
    input once more; with ``materialize`` (the default) that is checkpointed first.
    """
    spark = df.sparkSession
    shared_dir(spark)
    if materialize:
        df = df.checkpoint(eager=True)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ordering(score, tiebreak, descending)
    ranged = (df.repartitionByRange(n, F.col(group).asc_nulls_first(), *order)
                .withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid", group).orderBy(*order)))
    counts = ranged.groupBy("_pid", group).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = (counts.withColumn("_carry", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
                   .where(F.col("_carry") > 0)
                   .select(F.col("_pid").alias("_cpid"), F.col(group).alias("_cgroup"), "_carry"))
    joined = local.join(
        F.broadcast(carry),
        (F.col("_pid") == F.col("_cpid")) & F.col(group).eqNullSafe(F.col("_cgroup")), "left")
    position = (F.col("_local") + F.coalesce(F.col("_carry"), F.lit(0))).cast("int")
    return joined.withColumn(out, position).select(*df.columns, out)


def mean_rank(df: DataFrame, value: str, tiebreak: str, out: str) -> DataFrame:
    """Add the rank of ``value`` among all rows, from 1 for the least; equal values share their mean rank.

    All rows are numbered by :func:`rank_within`, so no task sorts them alone.
    """
    rows = rank_within(df.withColumn("_all", F.lit(0)), "_all", value, tiebreak, "_position", descending=False)
    ranks = rows.groupBy(F.col(value).alias("_value")).agg(F.avg("_position").alias(out))
    return rows.join(ranks, F.col(value).eqNullSafe(F.col("_value")), "left").select(*df.columns, out)


def rank_within_window(df: DataFrame, group: str, score: str, tiebreak: str,
                       out: str = "position", descending: bool = True) -> DataFrame:
    """The plain window form of :func:`rank_within`, for small inputs and tests."""
    w = Window.partitionBy(group).orderBy(*ordering(score, tiebreak, descending))
    return df.withColumn(out, F.row_number().over(w))


def top_per_group(df: DataFrame, group: str, score: str, tiebreak: str, k: int = 1,
                  out: str = "position", descending: bool = True) -> DataFrame:
    """The first ``k`` rows of each group in score order, numbered 1..k.

    Catalyst plans ``row_number() <= k`` as a partial group limit in each task
    before the shuffle and a final one after it, so at most ``k`` rows per group
    and task cross the network however large a group is.
    """
    w = Window.partitionBy(group).orderBy(*ordering(score, tiebreak, descending))
    return df.withColumn(out, F.row_number().over(w)).where(F.col(out) <= k)


def best_per_group(df: DataFrame, group: str, score: str, tiebreak: str,
                   descending: bool = True) -> DataFrame:
    """The single best row of each group (top-1), without a position column."""
    return top_per_group(df, group, score, tiebreak, 1, "_pos", descending).drop("_pos")


def sort_desc(df: DataFrame, *keys: str, tiebreak: str | None = None) -> DataFrame:
    """Global sort, descending on each key with NULLs last, then ``tiebreak`` ascending.

    The sort range-partitions on sampled bounds, so it scales with the cluster.
    """
    order = [F.col(k).desc_nulls_last() for k in keys]
    if tiebreak:
        order.append(F.col(tiebreak).asc_nulls_last())
    return df.orderBy(*order)


def top_rows(df: DataFrame, order: list[Column], n: int = 20) -> DataFrame:
    """The first ``n`` rows in ``order``: a per-task top-n, then a merge of those."""
    return df.orderBy(*order).limit(n)
