"""The versioned table store, staging and the full refresh."""

from __future__ import annotations

import datetime

from lodgelens import jobs
from lodgelens.plans.refresh import RESULT_TABLES
from lodgelens.sources.store import TableStore
from tests.conftest import data_root, same_bag, spark_rows


def test_publish_is_atomic_and_replaces(spark, scratch):
    store = TableStore(spark, scratch)
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([(2, "y")], "k int, v string")
    store.publish({"t1": a, "t2": a})
    store.write("t1", b)          # written but never committed: invisible
    assert spark_rows(store.read("t1")) == [(1, "x")]
    store.publish({"t1": b})
    assert spark_rows(store.read("t1")) == [(2, "y")]
    assert spark_rows(store.read("t2")) == [(1, "x")]


def test_upsert_is_idempotent_and_keeps_newest(spark, scratch):
    store = TableStore(spark, scratch)
    first = spark.createDataFrame([(1, 10, "a"), (2, 10, "b")], "k int, ts int, v string")
    store.upsert("t", first, ["k"], order_by="ts")
    late = spark.createDataFrame([(1, 5, "old"), (3, 1, "c")], "k int, ts int, v string")
    store.upsert("t", late, ["k"], order_by="ts")
    store.upsert("t", late, ["k"], order_by="ts")
    assert sorted(spark_rows(store.read("t"))) == [(1, 10, "a"), (2, 10, "b"), (3, 1, "c")]


def test_staged_listing_file_cap(spark, scratch):
    store = TableStore(spark, scratch)
    folder = str(data_root() / "sf0.01")
    staged = jobs.stage_calendar(spark, folder, store=store)
    import os
    path = store.path("calendar").replace("file:", "")
    parts = [f for f in os.listdir(path) if f.endswith(".parquet")]
    assert 1 <= len(parts) <= 4
    assert staged.count() == jobs.raw_calendar(spark, folder).count()


def test_full_refresh_counts_and_rerun(spark, scratch):
    folder = str(data_root() / "odd")
    staging, results = TableStore(spark, scratch + "/staging"), TableStore(spark, scratch + "/results")
    first = {r["table"]: r["rows"] for r in
             jobs.full_refresh(spark, folder, staging=staging, results=results).collect()}
    tables_after_first = {t: sorted(spark_rows(results.read(t)), key=repr) for t in RESULT_TABLES}
    staging.write("listing", spark.createDataFrame([(1,)], "id bigint"))   # a stopped run
    second = {r["table"]: r["rows"] for r in
              jobs.full_refresh(spark, folder, staging=staging, results=results).collect()}
    assert first == second
    assert {t: sorted(spark_rows(results.read(t)), key=repr) for t in RESULT_TABLES} == tables_after_first
    expected = {
        "listing": jobs.cleaned_listings(spark, folder).count(),
        "calendar": jobs.raw_calendar(spark, folder).count(),
        "reviews": jobs.raw_reviews(spark, folder).count(),
        "budget_results": jobs.budget_results_reference_rate(spark, folder).count(),
        "luxury_results": jobs.luxury_results_reference_rate(spark, folder).count(),
        "response_review": jobs.response_review_reference_rate(spark, folder).count(),
        "vis_rr_turnover": jobs.turnover_response_correlation(spark, folder).count() and
        jobs._turnover(spark, folder).count(),
    }
    assert first == expected
    assert same_bag(spark_rows(results.read("budget_results")),
                    spark_rows(jobs.budget_results(spark, folder, store=TableStore(spark, scratch + "/b"))))


def test_reviews_of_an_earlier_input_are_not_returned(spark, scratch, tmp_path):
    import pyarrow.parquet as pq
    store = TableStore(spark, scratch)
    reviews = pq.read_table(f"{data_root()}/sf0.001/guest_reviews.parquet")
    pq.write_table(reviews, tmp_path / "guest_reviews.parquet")
    assert jobs.reviews_dedup(spark, str(tmp_path), store).count() > 0
    pq.write_table(reviews.slice(0, 0), tmp_path / "guest_reviews.parquet")
    spark.catalog.refreshByPath(str(tmp_path))
    assert jobs.reviews_dedup(spark, str(tmp_path), store).count() == 0


def test_upserts_by_month_leave_other_months_alone(spark, scratch):
    store = TableStore(spark, scratch, month_files=1)
    schema = "k int, day date, ts int, v string"

    def rows(*values):
        return spark.createDataFrame([(k, day and datetime.date.fromisoformat(day), ts, v) for k, day, ts, v in values], schema)

    def upsert(*values):
        return store.upsert_months("t", rows(*values), ["k", "day"], "day", order_by="ts")

    first = [(1, "2023-01-05", 5, "a"), (2, "2023-01-31", 5, "b"), (1, "2023-02-01", 5, "c"), (3, None, 5, "d")]
    assert upsert(*first) == ["2023-01", "2023-02", "none"]
    before = store.month_versions("t")
    assert upsert(*first) == [] and store.month_versions("t") == before
    assert upsert((1, "2023-02-01", 9, "new"), (1, "2023-01-05", 4, "older"), (9, "2023-03-01", 1, None)) == ["2023-02", "2023-03"]
    after = store.month_versions("t")
    assert {m for m in after if after[m] == before.get(m)} == {"2023-01", "none"}
    expected = [*first[:2], (1, "2023-02-01", 9, "new"), first[3], (9, "2023-03-01", 1, None)]
    assert store.read_months("t").columns == ["k", "day", "ts", "v"]
    assert same_bag(spark_rows(store.read_months("t")), spark_rows(rows(*expected)))
    assert store.read_months("t", ["2022-01"]).count() == 0


def test_upserts_by_month_without_an_order_replace_changed_rows(spark, scratch):
    store = TableStore(spark, scratch)
    for values, written in [([(1, None), (2, "x")], ["2023-01"]), ([(1, None)], []), ([(1, "y")], ["2023-01"])]:
        updates = spark.createDataFrame([(k, datetime.date(2023, 1, k), v) for k, v in values], "k int, day date, v string")
        assert store.upsert_months("t", updates, ["k"], "day") == written
    assert sorted((r["k"], r["v"]) for r in store.read_months("t").collect()) == [(1, "y"), (2, "x")]


def test_a_calendar_delivered_twice_is_stored_once(spark, scratch):
    store, folder = TableStore(spark, scratch), str(data_root() / "odd")
    latest = jobs.calendar_latest(spark, folder, store)
    versions = store.month_versions("calendar_by_month")
    jobs.calendar_latest(spark, folder, store)
    assert store.month_versions("calendar_by_month") == versions
    assert same_bag(spark_rows(store.read_months("calendar_by_month")), spark_rows(latest))
