"""Results kept current from deliveries of new rows.

Per listing, the store keeps what later rows only add to: its cleaned row, its reviews and
positive reviews, and its booked days. A delivery is scored alone and added; reviews and
calendar rows that came before are never read again. The four result tables follow from
these small tables, and only streets on which a score has changed are ranked anew.

A delivery's tables and results are published in one commit that also names the delivery,
so one that stopped halfway can be repeated, and one that is complete is not added twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.operators.ranking import rank_within
from lodgelens.plans import calendar as cal
from lodgelens.plans import cleaning, features, rankings, responsiveness as resp, reviews as rev
from lodgelens.sources.store import TableStore

RANKINGS = {"budget_results": rankings.BUDGET_WEIGHTS, "luxury_results": rankings.LUXURY_WEIGHTS}


def _added(store: TableStore, table: str, new: DataFrame) -> DataFrame:
    """The stored counts per listing plus those of ``new``."""
    rows = store.read(table).unionByName(new) if store.exists(table) else new
    counts = [c for c in new.columns if c != "listing_id"]
    return rows.groupBy("listing_id").agg(*[F.sum(c).alias(c) for c in counts])


def updated_ranking(feats: DataFrame, weights: dict[str, float], ranked: DataFrame | None) -> DataFrame:
    """:func:`~lodgelens.plans.rankings.street_ranking` of ``feats``, given an earlier ranking.

    Streets whose listings and scores are the same keep their positions; the others are
    numbered again. When a scaling bound moves, all scores change and so all streets do.
    """
    scored = rankings.scored(feats, weights)
    if ranked is None:
        return rank_within(scored, "street", "overall_score", "id")
    old = ranked.select("id", F.col("street").alias("old_street"), F.col("overall_score").alias("old_score"),
                        F.col("position").alias("old_position"))
    both = scored.withColumn("here", F.lit(True)).join(old, "id", "full")
    same = (F.col("here") & F.col("old_position").isNotNull() & F.col("street").eqNullSafe(F.col("old_street"))
            & F.col("overall_score").eqNullSafe(F.col("old_score")))
    # NULL is a street of its own; an array with it joins like any other value.
    streets = both.where(~F.coalesce(same, F.lit(False))).select(F.explode(F.array_distinct(F.concat(
        F.when(F.col("here"), F.array(F.array("street"))).otherwise(F.array()),
        F.when(F.col("old_position").isNotNull(), F.array(F.array("old_street"))).otherwise(F.array())))).alias("key")).distinct()
    rows = both.where("here").withColumn("key", F.array("street"))
    kept = rows.join(streets, "key", "left_anti").select(*scored.columns, F.col("old_position").alias("position"))
    moved = rows.join(streets, "key", "left_semi").select(*scored.columns)
    return kept.unionByName(rank_within(moved, "street", "overall_score", "id"))


def add_delivery(store: TableStore, delivery: str, raw_listings: DataFrame, raw_calendar: DataFrame,
                 raw_reviews: DataFrame, lexicon: DataFrame) -> None:
    """Add newly arrived rows and publish the four result tables.

    Deliveries must be named in ascending order, for example by their time; one that is not
    later than the last is taken for a repetition and left out. A listing that arrives again
    replaces its earlier row; reviews and calendar rows always count as new.
    """
    last = store.version("last_delivery")
    if last is not None and delivery <= last:
        return
    listing = cleaning.clean_listings(raw_listings)
    if store.exists("listing"):
        listing = store.read("listing").join(raw_listings.select("id"), "id", "left_anti").unionByName(listing)
    versions = store.write_all({
        "listing": listing,
        "review_counts": _added(store, "review_counts", rev.review_counts(raw_reviews, lexicon)),
        "booked_days": _added(store, "booked_days", cal.booked_days(raw_calendar)),
    })
    listing, counts, booked = (store.read(t, versions[t]) for t in ("listing", "review_counts", "booked_days"))
    rates, responses = rev.rates_of(counts), resp.response_score(listing)
    versions["features"] = store.write("features", features.listing_features(
        features.price_scores(listing), rates, cal.booking_score(booked)))
    feats = store.read("features", versions["features"])
    versions |= store.write_all({
        **{name: updated_ranking(feats, weights, store.read(name) if store.exists(name) else None)
           for name, weights in RANKINGS.items()},
        "response_review": resp.response_review(responses, rates),
        "vis_rr_turnover": resp.listing_turnover(listing, booked, responses, rates),
    })
    store.commit({**versions, "last_delivery": delivery})


def moved_listings(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """``(ranking, id, old_position, new_position)`` of listings that moved on their street or are new."""
    parts = []
    for name, ranked in after.items():
        old = before[name].select("id", F.col("position").alias("old_position"))
        pairs = ranked.select("id", F.col("position").alias("new_position")).join(old, "id", "left")
        parts.append(pairs.where(~F.col("new_position").eqNullSafe(F.col("old_position"))).select(
            F.lit(name).alias("ranking"), "id", "old_position", "new_position"))
    return parts[0].unionByName(parts[1])
