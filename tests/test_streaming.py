"""Streams equal their batch queries whatever the batch boundaries, and resume from checkpoints."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from lodgelens import jobs
from lodgelens import streaming as st
from lodgelens.sources.store import TableStore
from tests.conftest import data_root, same_bag, spark_rows


def _split(src_dir: str, out_dir: str, table: str, pieces: int, start: int = 0, stop: int | None = None):
    """Write rows [start, stop) of a table as ``pieces`` files, keeping file order."""
    import os
    t = pq.read_table(f"{src_dir}/{table}.parquet")
    t = t.slice(start, (stop if stop is not None else t.num_rows) - start)
    os.makedirs(f"{out_dir}/{table}.parquet", exist_ok=True)
    step = max(1, -(-t.num_rows // pieces))
    for n, off in enumerate(range(0, t.num_rows, step)):
        pq.write_table(t.slice(off, step), f"{out_dir}/{table}.parquet/part-{start:08d}-{n:04d}.parquet")
    return t.num_rows


@pytest.fixture
def split_inputs(tmp_path):
    src = str(data_root() / "odd")
    out = str(tmp_path / "in")
    for table in ("guest_reviews", "calendar_days"):
        _split(src, out, table, 4)
    return src, out


def _paths(spark, scratch):
    return st.StreamPaths(TableStore(spark, scratch + "/tables"), scratch + "/checkpoints")


def test_review_rate_stream_equals_batch(spark, scratch, split_inputs):
    src, out = split_inputs
    paths = _paths(spark, scratch)
    st.stream_review_rate(st.table_stream(spark, out, "guest_reviews"), jobs.lexicon(spark, src), paths)
    assert same_bag(spark_rows(st.jobs.review_rate_table(paths.store)),
                    spark_rows(jobs.review_rate(spark, src)))


def test_booked_days_stream_resumes_without_double_counting(spark, scratch, tmp_path):
    src = str(data_root() / "odd")
    out = str(tmp_path / "in")
    total = pq.read_metadata(f"{src}/calendar_days.parquet").num_rows
    half = total // 2
    _split(src, out, "calendar_days", 3, 0, half)
    paths = _paths(spark, scratch)
    st.stream_booked_days(st.table_stream(spark, out, "calendar_days"), paths)
    st.stream_booked_days(st.table_stream(spark, out, "calendar_days"), paths)   # nothing new
    _split(src, out, "calendar_days", 2, half, total)                          # more files land
    st.stream_booked_days(st.table_stream(spark, out, "calendar_days"), paths)
    assert same_bag(spark_rows(paths.store.read("booked_days")), spark_rows(jobs.booked_days(spark, src)))


def test_calendar_latest_stream_with_late_snapshots(spark, scratch, split_inputs):
    src, out = split_inputs
    paths = _paths(spark, scratch)
    st.stream_calendar_latest(st.table_stream(spark, out, "calendar_days"), paths)
    from lodgelens.plans import calendar as cal
    batch = cal.calendar_latest(jobs.raw_calendar(spark, src))
    assert same_bag(spark_rows(paths.store.read_months("calendar_by_month")), spark_rows(batch))


def test_daily_reviews_stream_counts_repeats_once(spark, scratch, split_inputs):
    src, out = split_inputs
    paths = _paths(spark, scratch)
    st.stream_daily_reviews(st.table_stream(spark, out, "guest_reviews"), paths)
    reviews = jobs.raw_reviews(spark, src)
    expected = reviews.dropDuplicates(["review_id"]).groupBy("date").count()
    assert same_bag(spark_rows(paths.store.read("daily_reviews")), spark_rows(expected))


def test_budget_results_stream_equals_batch(spark, scratch, split_inputs):
    src, out = split_inputs
    paths = _paths(spark, scratch)
    st.stream_budget_results(st.table_stream(spark, out, "guest_reviews"),
                             st.table_stream(spark, out, "calendar_days"),
                             jobs.cleaned_listings(spark, src), jobs.lexicon(spark, src), paths)
    batch = jobs.budget_results(spark, src, store=TableStore(spark, scratch + "/batch"))
    assert same_bag(spark_rows(paths.store.read("budget_results")), spark_rows(batch))


def test_correlation_stream_equals_batch(spark, scratch, split_inputs):
    src, out = split_inputs
    paths = _paths(spark, scratch)
    st.stream_response_review_correlation(st.table_stream(spark, out, "guest_reviews"),
                                          jobs.cleaned_listings(spark, src), jobs.lexicon(spark, src),
                                          paths)
    got = paths.store.read("response_review_correlation").first()["correlation"]
    want = jobs.response_review_correlation(spark, src).first()["correlation"]
    assert got == pytest.approx(want, abs=1e-12)


def test_correlation_takes_out_what_changed_listings_added_before(spark, scratch, split_inputs):
    src, out = split_inputs
    paths = _paths(spark, scratch)
    st.stream_response_review_correlation(st.table_stream(spark, out, "guest_reviews", files_per_batch=1),
                                          jobs.cleaned_listings(spark, src), jobs.lexicon(spark, src), paths)
    sums = paths.store.read("response_review_sums").first()
    pairs = jobs._pairs(spark, src, "positive").where("response_score IS NOT NULL")
    assert sums["n"] == pairs.count()
    want = jobs.response_review_correlation(spark, src).first()["correlation"]
    assert paths.store.read("response_review_correlation").first()["correlation"] == pytest.approx(want, abs=1e-12)


def test_both_budget_streams_run_together(spark, scratch, split_inputs):
    src, out = split_inputs
    paths = _paths(spark, scratch)
    streams = st.stream_budget_results(
        st.table_stream(spark, out, "guest_reviews", files_per_batch=2), st.table_stream(spark, out, "calendar_days", files_per_batch=2),
        jobs.cleaned_listings(spark, src), jobs.lexicon(spark, src), paths, available_now=False)
    for stream in streams:
        stream.processAllAvailable()
        stream.stop()
    batch = jobs.budget_results(spark, src, store=TableStore(spark, scratch + "/batch"))
    assert same_bag(spark_rows(paths.store.read("budget_results")), spark_rows(batch))


def test_stream_ignores_files_of_similar_names(spark, scratch, tmp_path):
    import pyarrow.parquet as pq
    reviews = pq.read_table(f"{data_root()}/sf0.001/guest_reviews.parquet")
    pq.write_table(reviews.slice(0, 7), tmp_path / "guest_reviews.parquet")
    pq.write_table(reviews.slice(7, 20), tmp_path / "guest_reviews.parquet_old")
    seen = []
    (st.table_stream(spark, str(tmp_path), "guest_reviews").writeStream
       .foreachBatch(lambda batch, _: seen.append(batch.count())).option("checkpointLocation", scratch)
       .trigger(availableNow=True).start().awaitTermination())
    assert sum(seen) == 7
