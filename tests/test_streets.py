"""Misspelt streets, on street names made up for these tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lodgelens.plans.streets import misspelt_streets, one_slip


@pytest.mark.parametrize("a, b, expected", [
    ("maple", "maple", False), ("maple", "mapel", True), ("maple", "aple", True), ("maple", "maples", True), ("maple", "mable", True),
    ("maple", "mpale", True), ("maple", "mlpae", False), ("abcde", "bcdef", False), ("é", "e", True), ("ab", "ba", True), ("a", "", True)])
def test_one_slip(spark, a, b, expected):
    row = spark.createDataFrame([(a, b)], "a string, b string").select(one_slip(F.col("a"), F.col("b")), one_slip(F.col("b"), F.col("a")))
    assert tuple(row.first()) == (expected, expected)


def test_rare_spellings_are_corrected_and_short_or_numbered_names_are_not(spark):
    counts = {"Maple Street": 5, "maple  street ": 1, "Mapel Street": 1, "Maple, Streat": 2, "Mapel Streat": 1, "Oak": 9, "Oat": 1, "12345 Elm": 9,
              "12346 Elm": 1, "Île Blanche": 3, "Ile Blanche": 3, "Rue Blanche": 3, "Ruelle Blanch": 1, "Ile Blanch": 1, None: 4, "": 2}
    rows = [(s,) for s, n in counts.items() for _ in range(n)]
    found = misspelt_streets(spark.createDataFrame(rows, "street string").repartition(3)).collect()
    assert {r["street"]: (r["listings"], r["correction"]) for r in found} == {
        "mapel street": (1, "maple street"), "maple streat": (2, "maple street"), "mapel streat": (1, "maple streat"),
        "ile blanch": (1, "ile blanche")}
