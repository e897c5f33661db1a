"""Approximate queries stay within their stated error bounds of brute-force answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from lodgelens import jobs
from tests.conftest import data_root


def _positions(sorted_values, v):
    first = sorted_values.index(v) + 1
    last = len(sorted_values) - sorted_values[::-1].index(v)
    return first, last


def _close_rank(sorted_values, v, q):
    n = len(sorted_values)
    target = math.ceil(q * n)
    first, last = _positions(sorted_values, v)
    gap = 0 if first <= target <= last else min(abs(first - target), abs(last - target))
    return gap <= 0.01 * n


def test_distinct_reviewers_within_five_percent(spark):
    folder = str(data_root() / "sf0.01")
    approx = {r["listing_id"]: r["reviewers"] for r in jobs.approx_distinct_reviewers(spark, folder).collect()}
    exact = {r["listing_id"]: r["n"] for r in jobs.raw_reviews(spark, folder).groupBy("listing_id")
             .agg(F.count_distinct("reviewer_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_heavy_hitters(spark):
    folder = str(data_root() / "odd")
    reviews = jobs.raw_reviews(spark, folder)
    total = reviews.count()
    counts = {r["listing_id"]: r["count"] for r in reviews.groupBy("listing_id").count().collect()}
    got = {r["listing_id"]: r["reviews"] for r in jobs.heavy_hitter_listings(spark, folder).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[k] >= 0.005 * total and abs(got[k] - counts[k]) <= 0.001 * total for k in got)


def test_review_rate_deciles(spark):
    folder = str(data_root() / "sf0.01")
    rates = sorted(r["review_rate"] for r in jobs.review_rate(spark, folder).collect())
    got = sorted((r["decile"], r["value"]) for r in jobs.approx_review_rate_quantiles(spark, folder).collect())
    assert [d for d, _ in got] == list(range(1, 10))
    assert all(_close_rank(rates, v, d / 10) for d, v in got)
    assert [v for _, v in got] == sorted(v for _, v in got)


def test_street_price_quartiles(spark):
    folder = str(data_root() / "odd")
    listings = jobs.cleaned_listings(spark, folder).where(F.col("price").isNotNull())
    by_street: dict = {}
    for r in listings.select("street", "price").collect():
        by_street.setdefault(r["street"], []).append(r["price"])
    got = jobs.approx_street_price_quantiles(spark, folder).collect()
    assert {r["street"] for r in got} == set(by_street)
    for r in got:
        values = sorted(by_street[r["street"]])
        assert r["listings"] == len(values)
        assert r["p25"] <= r["p50"] <= r["p75"]
        for q, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            assert _close_rank(values, v, q)
