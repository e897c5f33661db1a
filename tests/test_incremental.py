"""Results updated from deliveries equal a full refresh of everything delivered."""

from __future__ import annotations

from pyspark.sql import functions as F

from lodgelens import jobs
from lodgelens.plans import incremental, refresh
from lodgelens.plans.rankings import BUDGET_WEIGHTS, street_ranking
from lodgelens.sources import TableStore
from tests.conftest import data_root, same_bag, spark_rows

FEATURES = "id long, street string, bud_price double"


def ranked(spark, rows, before=None):
    feats = spark.createDataFrame(rows, FEATURES).select(
        "*", F.lit(0.0).alias("review_rate"), F.lit(0.0).alias("booking_score"), *[F.lit("x").alias(c) for c in ("name", "property_type")],
        F.lit(1).alias("price"))
    found = incremental.updated_ranking(feats, BUDGET_WEIGHTS, before).checkpoint()
    assert same_bag(spark_rows(found), spark_rows(street_ranking(feats, BUDGET_WEIGHTS)))
    return found


def test_only_changed_streets_are_ranked_again(spark, monkeypatch):
    first = [(1, "Oak", 0.5), (2, "Oak", 0.7), (3, "Elm", 0.1), (4, None, 0.2), (5, None, None), (6, "Ash", 0.3), (7, "Ash", 0.3)]
    before = ranked(spark, first)
    seen = []
    rank = incremental.rank_within
    monkeypatch.setattr(incremental, "rank_within", lambda df, *a: seen.append({r["id"] for r in df.collect()}) or rank(df, *a))
    ranked(spark, first, before)
    ranked(spark, [*first[:2], (3, "Elm", 0.1), *first[3:], (8, None, 0.9)], before)
    ranked(spark, [(1, "Elm", 0.5), *first[1:]], before)      # one listing has moved to another street
    ranked(spark, first[:-1], before)                         # one is gone
    assert seen == [set(), {4, 5, 8}, {1, 2, 3}, {6}]


def test_deliveries_add_up_to_a_full_refresh(spark, scratch):
    folder = str(data_root() / "odd")
    store, whole = TableStore(spark, f"{scratch}/parts"), TableStore(spark, f"{scratch}/whole")
    raw = [jobs.raw_listings(spark, folder), jobs.raw_calendar(spark, folder), jobs.raw_reviews(spark, folder)]
    keys = ["id", "listing_id", "review_id"]
    words = jobs.lexicon(spark, folder)
    for i in range(2):
        part = [df.where(F.coalesce(F.pmod(F.xxhash64(k), F.lit(3)) > 0, F.lit(True)) == (i == 0)) for df, k in zip(raw, keys)]
        store.write("review_counts", words)                       # a run that stopped before its commit
        incremental.add_delivery(store, f"day {i}", *part, words)
        incremental.add_delivery(store, f"day {i}", *part, words)  # the same delivery once more
    jobs.full_refresh(spark, folder, staging=TableStore(spark, f"{scratch}/staging"), results=whole)
    for table in refresh.RESULT_TABLES:
        assert same_bag(spark_rows(store.read(table)), spark_rows(whole.read(table))), table
