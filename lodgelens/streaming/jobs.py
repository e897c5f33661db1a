"""Streaming jobs. See the package docstring for the delivery guarantees."""

from __future__ import annotations

import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.functions.parsing import parse_flag
from lodgelens.operators.relational import union
from lodgelens.operators.stats import MOMENTS, correlation_of, moment_sums
from lodgelens.plans import calendar as cal
from lodgelens.plans import features, rankings, responsiveness as resp
from lodgelens.plans.incremental import updated_ranking
from lodgelens.plans.reviews import rates_of, review_counts
from lodgelens.sources.store import TableStore
from lodgelens.sources.tables import SCHEMAS


@dataclass
class StreamPaths:
    """Where a stream keeps its result tables and its checkpoints."""

    store: TableStore
    checkpoints: str

    def checkpoint(self, name: str) -> str:
        return f"{self.checkpoints.rstrip('/')}/{name}"


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """Read table ``name`` of ``data_dir`` as a stream of its files in order.

    The table may be one Parquet file or a folder of them, of which new files are
    picked up as they land. Files of similar names beside it are not read.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    folder, file = data_dir.rstrip("/"), f"{name}.parquet"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{file}")
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return reader.parquet(f"{folder}/{file}")
    return reader.option("pathGlobFilter", file).parquet(folder)


def _run(df: DataFrame, mode: str, handler, checkpoint: str, available_now: bool = True):
    """Start ``df`` with a ``foreachBatch`` handler; with ``available_now`` run to the end."""
    writer = df.writeStream.outputMode(mode).foreachBatch(handler) \
        .option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return None
    return writer.start()


# ---------------------------------------------------------------- review rate
def stream_review_rate(reviews: DataFrame, lexicon: DataFrame, paths: StreamPaths,
                       available_now: bool = True, on_update=None, along_with=None):
    """Keep per-listing positive and total review counts; the rate is their ratio.

    ``on_update(store)`` runs after each merged micro-batch. ``along_with(changed)`` gets the
    changed listings' new counts and returns tables to publish in one commit with them.
    """
    def merge(batch: DataFrame, epoch: int) -> None:
        if along_with is None:
            paths.store.upsert("review_counts", batch, ["listing_id"])
        else:
            changed = paths.store.read("changed_counts", paths.store.write("changed_counts", batch))
            paths.store.upsert("review_counts", changed, ["listing_id"], along_with=along_with(changed))
        if on_update is not None:
            on_update(paths.store)

    return _run(review_counts(reviews, lexicon), "update", merge,
                paths.checkpoint("review_counts"), available_now)


def review_rate_table(store: TableStore) -> DataFrame:
    return rates_of(store.read("review_counts"))


# ---------------------------------------------------------------- booked days
def stream_booked_days(calendar: DataFrame, paths: StreamPaths, available_now: bool = True,
                       on_update=None):
    """Keep per-listing booked-day counts (rows not exactly 't')."""
    counts = calendar.groupBy("listing_id").agg(
        F.count_if(~parse_flag("available")).cast("bigint").alias("booked_days"))

    def merge(batch: DataFrame, epoch: int) -> None:
        paths.store.upsert("booked_days", batch, ["listing_id"])
        if on_update is not None:
            on_update(paths.store)

    return _run(counts, "update", merge, paths.checkpoint("booked_days"), available_now)


# ---------------------------------------------------------------- latest calendar
def stream_calendar_latest(calendar: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Upsert each micro-batch's newest snapshot rows into the calendar keyed by (listing_id, date).

    A stored row is replaced only by a row with a later ``scraped_at``, so late
    deliveries of old snapshots never win and are never dropped unseen.
    """
    def merge(batch: DataFrame, epoch: int) -> None:
        latest = cal.calendar_latest(batch)
        paths.store.upsert_months("calendar_by_month", latest, ["listing_id", "date"], "date", order_by="scraped_at")

    return _run(calendar, "append", merge, paths.checkpoint("calendar_by_month"), available_now)


# ---------------------------------------------------------------- daily reviews
def stream_daily_reviews(reviews: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Distinct reviews per review date.

    Review ids seen so far are kept in the state store, so a repeated delivery
    counts once; there is no watermark, because reviews arriving years late
    must still count in their own day.
    """
    daily = reviews.select("review_id", "date").dropDuplicates(["review_id"]) \
        .groupBy("date").agg(F.count(F.lit(1)).alias("reviews"))

    def merge(batch: DataFrame, epoch: int) -> None:
        paths.store.upsert("daily_reviews", batch, ["date"])

    return _run(daily, "update", merge, paths.checkpoint("daily_reviews"), available_now)


# ---------------------------------------------------------------- correlation
def stream_response_review_correlation(reviews: DataFrame, listings: DataFrame, lexicon: DataFrame,
                                       paths: StreamPaths, available_now: bool = True):
    """Keep the response-score / review-rate correlation current as reviews arrive.

    ``listings`` are the cleaned listings. Only sums over all reviewed listings are kept:
    each micro-batch takes out what its listings added before and adds what they do now.
    The sums are published with the counts they belong to, so a repeated batch changes nothing.
    """
    responses, store = resp.response_score(listings), paths.store

    def sums(counts: DataFrame, sign: int) -> DataFrame:
        pairs = resp.response_review(responses, rates_of(counts)).where("response_score IS NOT NULL AND review_rate IS NOT NULL")
        # Both values are measured from the middle of their range, which keeps the sums exact.
        found = pairs.agg(*moment_sums(F.col("response_score") / 200 - 1, F.col("review_rate") - 0.5))
        return found.select(*[(sign * F.coalesce(c, F.lit(0.0))).alias(c) for c in MOMENTS])

    def tables(changed: DataFrame) -> dict[str, DataFrame]:
        parts = [sums(changed, 1)]
        if store.exists("review_counts"):
            parts += [sums(store.read("review_counts").join(changed.select("listing_id"), "listing_id", "left_semi"), -1),
                      store.read("response_review_sums")]
        total = union(parts).agg(*[F.sum(c).alias(c) for c in MOMENTS])
        r = correlation_of({c: F.col(c) for c in MOMENTS})
        return {"response_review_sums": total, "response_review_correlation": total.select(
            F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("correlation"))}

    return stream_review_rate(reviews, lexicon, paths, available_now, along_with=tables)


# ---------------------------------------------------------------- budget ranking
def budget_results_from_tables(listings: DataFrame, store: TableStore) -> DataFrame:
    """The budget ranking from the streamed per-listing tables and the static listings.

    Streets on which no score has changed keep the positions published before.
    """
    prices = features.price_scores(listings)
    bookings = cal.booking_score(store.read("booked_days"))
    feats = features.listing_features(prices, review_rate_table(store), bookings)
    ranked = store.read("budget_results") if store.exists("budget_results") else None
    return updated_ranking(feats.checkpoint(), rankings.BUDGET_WEIGHTS, ranked)


def stream_budget_results(reviews: DataFrame, calendar: DataFrame, listings: DataFrame,
                          lexicon: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Keep the per-street budget ranking current as reviews and calendar rows arrive.

    Both streams merge into their per-listing tables; after each merge all
    scores are computed from these tables (so scaling bounds cover all rows
    seen), streets with other scores than before are ranked again, and the
    ranking is republished once both tables exist.
    """
    turn = threading.Lock()

    def refresh(store: TableStore) -> None:
        # One at a time, so that the ranking published last has seen both tables' latest rows.
        with turn:
            if store.exists("review_counts") and store.exists("booked_days"):
                store.publish({"budget_results": budget_results_from_tables(listings, store)})

    first = stream_review_rate(reviews, lexicon, paths, available_now, on_update=refresh)
    second = stream_booked_days(calendar, paths, available_now, on_update=refresh)
    return None if available_now else (first, second)
