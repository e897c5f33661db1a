"""Operators: scaling, correlation, density, least squares and skew-proof ranking."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgelens.operators import (
    least_squares_2, min_max_scale, pearson, rank_within, rank_within_window, scatter_density,
    top_per_group,
)


def test_min_max_edges(spark):
    const = spark.createDataFrame([(1, 7), (2, 7)], "id int, x int")
    assert [r["s"] for r in min_max_scale(const, "x", "s").orderBy("id").collect()] == [0.5, 0.5]
    gap = spark.createDataFrame([(1, 7), (2, None), (3, 9)], "id int, x int")
    assert [r["s"] for r in min_max_scale(gap, "x", "s").orderBy("id").collect()] == [0.0, None, 1.0]
    empty = spark.createDataFrame([], "id int, x int")
    assert min_max_scale(empty, "x", "s").count() == 0


def test_min_max_matches_ml_scaler(spark):
    from pyspark.ml.feature import MinMaxScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array
    rng = np.random.default_rng(7)
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(rng.normal(size=500))], "id int, x double")
    ours = min_max_scale(df, "x", "s")
    vec = VectorAssembler(inputCols=["x"], outputCol="v").transform(df)
    ml = MinMaxScaler(inputCol="v", outputCol="m").fit(vec).transform(vec) \
        .select("id", vector_to_array("m")[0].alias("m"))
    both = ours.join(ml, "id").collect()
    assert max(abs(r["s"] - r["m"]) for r in both) < 1e-12


def test_pearson_edges(spark):
    def corr(rows):
        df = spark.createDataFrame(rows, "x double, y double")
        return pearson(df, "x", "y").first()["correlation"]
    assert corr([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)]) is None
    assert corr([(1.0, 2.0)]) is None
    assert corr([(1.0, 1.0), (2.0, 2.0), (None, 9.0)]) == pytest.approx(1.0)
    assert corr([]) is None


def test_density_edges(spark):
    df = spark.createDataFrame([(0.0, 1.0), (10.0, 1.0), (5.0, 1.0)], "x double, y double")
    cells = {(r["x_bin"], r["y_bin"]): r["n"] for r in scatter_density(df, "x", "y", 20).collect()}
    assert cells == {(0, 0): 1, (19, 0): 1, (10, 0): 1}


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x1 = rng.integers(0, 400, 200).astype(float)
    x2 = rng.random(200)
    y = 80 + 0.02 * x1 + 5 * x2 + rng.normal(size=200)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for a, b, c in zip(x1, x2, y)],
                               "x1 double, x2 double, y double")
    got = {r["term"]: r["coefficient"] for r in least_squares_2(df, "y", "x1", "x2").collect()}
    design = np.column_stack([np.ones(200), x1, x2])
    want = np.linalg.lstsq(design, y, rcond=None)[0]
    assert [got["intercept"], got["x1"], got["x2"]] == pytest.approx(list(want), rel=1e-9)


def test_least_squares_not_unique(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0), (2.0, 4.0, 5.0), (3.0, 6.0, 8.0)],
                               "x1 double, x2 double, y double")
    rows = least_squares_2(df, "y", "x1", "x2").collect()
    assert all(r["coefficient"] is None for r in rows) and {r["rows"] for r in rows} == {3}


def _skewed(spark, n=3000):
    rng = np.random.default_rng(11)
    rows = []
    for i in range(n):
        street = "hot" if i % 3 == 0 else (None if i % 97 == 0 else f"s{rng.integers(0, 40)}")
        score = None if i % 53 == 0 else float(rng.integers(0, 50))
        rows.append((i, street, score))
    return spark.createDataFrame(rows, "id bigint, street string, score double")


def test_rank_within_equals_window_with_a_hot_group(spark):
    df = _skewed(spark)
    ours = rank_within(df, "street", "score", "id", partitions=7)
    plain = rank_within_window(df, "street", "score", "id")
    a = {r["id"]: r["position"] for r in ours.collect()}
    b = {r["id"]: r["position"] for r in plain.collect()}
    assert a == b and len(a) == 3000


def test_rank_within_spreads_the_hot_group(spark):
    df = _skewed(spark)
    ranged = df.repartitionByRange(7, F.col("street").asc_nulls_first(), F.col("score").desc_nulls_last(),
                                   "id").withColumn("p", F.spark_partition_id())
    hot = ranged.where(F.col("street") == "hot").select("p").distinct().count()
    assert hot >= 2


def test_top_per_group_plans_a_partial_limit(spark):
    df = _skewed(spark)
    top = top_per_group(df, "street", "score", "id", 3)
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    ranks = {r["id"]: r["position"] for r in rank_within_window(df, "street", "score", "id").collect()}
    assert {r["id"] for r in top.collect()} == {i for i, p in ranks.items() if p <= 3}


@pytest.mark.parametrize("partitions", [2, 4, 7])
def test_positions_have_no_gaps_whatever_the_partitioning(spark, partitions):
    rows = spark.range(24_000).select(
        "id", F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 40)).alias("street"),
        (F.xxhash64("id") % 50).cast("double").alias("score"), F.sha2(F.col("id").cast("string"), 256).alias("note"))
    found = (rank_within(rows, "street", "score", "id", partitions=partitions).groupBy("street")
             .agg(F.count("*").alias("n"), F.countDistinct("position").alias("d"), F.min("position").alias("low"),
                  F.max("position").alias("high")).collect())
    assert found and all(r["n"] == r["d"] == r["high"] and r["low"] == 1 for r in found)
