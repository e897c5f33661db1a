"""Staging of the raw inputs and the scheduled full refresh of all results.

A refresh stages the three inputs (cleaned listings, parsed calendar, raw
reviews) as Parquet, computes the per-listing review rates and booked days
once from the staged copies and stores them, computes the four result tables
from those, and publishes all four in one commit. Every table is replaced,
never appended to; a run that stops partway publishes nothing, so a rerun
leaves the same tables as one clean run.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.plans import calendar as cal
from lodgelens.plans import cleaning, features, rankings, responsiveness as resp, reviews as rev
from lodgelens.sources.jdbc import write_jdbc
from lodgelens.sources.store import TableStore

# Staged copies are capped at this many Parquet files each.
STAGED_FILES = 4
RESULT_TABLES = ("budget_results", "luxury_results", "response_review", "vis_rr_turnover")
STAGED_TABLES = ("listing", "calendar", "reviews")


@dataclass
class JdbcTarget:
    """A database reached through Spark's JDBC connector."""

    url: str
    options: dict[str, str] = field(default_factory=dict)

    def replace(self, df: DataFrame, table: str) -> None:
        write_jdbc(df, self.url, table, self.options)


def staged_inputs(raw_listings: DataFrame, raw_calendar: DataFrame,
                  raw_reviews: DataFrame) -> dict[str, DataFrame]:
    """The staged form of each input: cleaned listings, parsed calendar, reviews unchanged."""
    return {
        "listing": cleaning.clean_listings(raw_listings),
        "calendar": cleaning.clean_calendar(raw_calendar),
        "reviews": raw_reviews,
    }


def stage(store: TableStore, tables: dict[str, DataFrame], database: JdbcTarget | None = None,
          max_files: int | None = STAGED_FILES) -> dict[str, DataFrame]:
    """Write each table as a new Parquet version, publish them together, mirror to a database.

    Returns the staged tables read back from Parquet, so later steps read the
    staged copy instead of recomputing it.
    """
    versions = store.write_all(tables, max_files)
    store.commit(versions)
    staged = {name: store.read(name, versions[name]) for name in tables}
    if database is not None:
        for name, df in staged.items():
            database.replace(df, name)
    return staged


def compute_results(listing: DataFrame, calendar: DataFrame, reviews: DataFrame,
                    lexicon: DataFrame | None, work: TableStore,
                    rate: str = "positive") -> dict[str, DataFrame]:
    """The four result tables from the staged inputs.

    The per-listing review rates (the only step that reads every review text)
    and booked days are computed once and written to ``work``, which cuts the
    lineage: the four results and their retries read those small tables.
    """
    per_listing = {
        "review_rate": rev.review_rate(reviews, lexicon, rate),
        "booked_days": cal.booked_days(calendar),
    }
    versions = work.write_all(per_listing)
    work.commit(versions)
    rates = work.read("review_rate", versions["review_rate"])
    booked = work.read("booked_days", versions["booked_days"])

    prices = features.price_scores(listing)
    feats = features.listing_features(prices, rates, cal.booking_score(booked))
    responses = resp.response_score(listing)
    return {
        "budget_results": rankings.budget_ranking(feats),
        "luxury_results": rankings.luxury_ranking(feats),
        "response_review": resp.response_review(responses, rates),
        "vis_rr_turnover": resp.listing_turnover(listing, booked, responses, rates),
    }


def row_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """``(table, rows)`` for each table, as one lazy union of count aggregates."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def full_refresh(spark: SparkSession, raw_listings: DataFrame, raw_calendar: DataFrame,
                 raw_reviews: DataFrame, lexicon: DataFrame | None,
                 staging: TableStore, results: TableStore,
                 staging_db: JdbcTarget | None = None, results_db: JdbcTarget | None = None,
                 rate: str = "positive") -> DataFrame:
    """Stage, compute, publish; return ``(table, rows)`` for the seven written tables.

    All four results are written before any is published: they become visible
    in ``results`` in one commit, and only then are they copied to the result
    database, each copy read from the published Parquet.
    """
    staged = stage(staging, staged_inputs(raw_listings, raw_calendar, raw_reviews), staging_db)
    computed = compute_results(staged["listing"], staged["calendar"], staged["reviews"],
                               lexicon, staging, rate)
    versions = results.write_all(computed)
    results.commit(versions)
    published = {name: results.read(name, versions[name]) for name in RESULT_TABLES}
    if results_db is not None:
        for name, df in published.items():
            results_db.replace(df, name)
    return row_counts(spark, {**staged, **published})
