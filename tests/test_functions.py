"""Edge cases of the parsing helpers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lodgelens.functions import (
    encode_ordinal, parse_flag, parse_money, parse_percent, strip_commas,
)


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_parse_money(spark):
    got = _one(spark, ["$1,250.00", "$85", "-$5.5", "free", "$30,000,000.00", None, "", "$74.00 "],
               parse_money)
    assert got == [125000, 85, 55, None, None, None, None, 7400]


def test_parse_percent(spark):
    assert _one(spark, ["90%", "99.5%", "N/A", None, "100.5%", "abc%", "NaN%"], parse_percent) == \
        [90, 99, None, None, 100, None, None]


def test_parse_flag(spark):
    assert _one(spark, ["t", "f", "T", None, " t"], parse_flag) == [True, False, False, False, False]


def test_encode_ordinal(spark):
    values = ["within an hour", "within a few hours", "within a day", "a few days or more", "N/A",
              "Within an hour", None, "within a week"]
    assert _one(spark, values, encode_ordinal) == [4, 3, 2, 1, 0, 0, 0, 0]


def test_strip_commas_keeps_types(spark):
    df = spark.createDataFrame([(1, "a,b, c", 2.5)], "id bigint, s string, x double")
    out = strip_commas(df)
    assert out.dtypes == df.dtypes
    assert out.first()["s"] == "ab c"


def test_ansi_setting_does_not_matter(spark):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            assert _one(spark, ["N/A", "$1,250.00", "99999999999"], parse_money) == [None, 125000, None]
            assert _one(spark, ["N/A", "97.5%"], parse_percent) == [None, 97]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
