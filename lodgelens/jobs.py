"""One entry point per analysis: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the raw tables as ``listings.parquet``,
``calendar_days.parquet``, ``guest_reviews.parquet`` and
``sentiment_words.parquet``, or as ``.tsv`` files of these names. Jobs that publish or stage tables write them to a
:class:`~lodgelens.sources.store.TableStore`; by default one below the shared
folder of the session (``spark.checkpoint.dir``), keyed by the data folder so
that different inputs never mix.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens import streaming as st
from lodgelens.functions.address import canonical_street
from lodgelens.operators.relational import spread, union
from lodgelens.operators.sentiment import apply_text_scorer, sentiment_label
from lodgelens.operators.stats import column_profile
from lodgelens.plans import calendar as cal
from lodgelens.plans import cleaning, demand, evidence, features, incremental, market, modeling, rankings, refresh
from lodgelens.plans import responsiveness as resp
from lodgelens.plans import review_text
from lodgelens.plans import reviews as rev
from lodgelens.plans import stays
from lodgelens.session import shared_dir
from lodgelens.sources.jdbc import read_jdbc
from lodgelens.sources.store import TableStore
from lodgelens.sources.tables import read_table


# ---------------------------------------------------------------- inputs
def raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def raw_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "calendar_days")


def raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "guest_reviews")


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentiment_words")


def cleaned_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_listings(raw_listings(spark, data_dir))


def store_for(spark: SparkSession, data_dir: str, purpose: str) -> TableStore:
    """The default table store for ``purpose`` ('results', 'staging', ...) of one input folder."""
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return TableStore(spark, f"{shared_dir(spark)}/lodgelens/{purpose}/{key}")


def _rates(spark: SparkSession, data_dir: str, rate: str) -> DataFrame:
    lex = lexicon(spark, data_dir) if rate == "positive" else None
    return rev.review_rate(raw_reviews(spark, data_dir), lex, rate)


def _booked(spark: SparkSession, data_dir: str) -> DataFrame:
    return cal.booked_days(raw_calendar(spark, data_dir))


def _features(spark: SparkSession, data_dir: str, rate: str) -> DataFrame:
    prices = features.price_scores(cleaned_listings(spark, data_dir))
    bookings = cal.booking_score(_booked(spark, data_dir))
    return features.listing_features(prices, _rates(spark, data_dir, rate), bookings)


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return resp.response_score(cleaned_listings(spark, data_dir))


def _pairs(spark: SparkSession, data_dir: str, rate: str) -> DataFrame:
    return resp.response_review(_responses(spark, data_dir), _rates(spark, data_dir, rate))


def _turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    return resp.listing_turnover(cleaned_listings(spark, data_dir), _booked(spark, data_dir),
                                 _responses(spark, data_dir), raw_reviews(spark, data_dir))


def _published(store: TableStore | None, spark: SparkSession, data_dir: str,
               name: str, df: DataFrame) -> DataFrame:
    """Replace result table ``name`` with ``df`` and return the published table."""
    store = store or store_for(spark, data_dir, "results")
    versions = store.publish({name: df})
    return store.read(name, versions[name])


# ---------------------------------------------------------------- reviews
def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polarity and label of every review row from the word list."""
    return rev.review_sentiment(raw_reviews(spark, data_dir), lexicon(spark, data_dir))


def review_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each listing's review rows labelled positive."""
    return _rates(spark, data_dir, "positive")


def review_rate_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each listing's review rows with a non-NULL comment."""
    return _rates(spark, data_dir, "non_null")


def listing_sentiment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows per listing by sentiment label."""
    return rev.listing_sentiment_mix(raw_reviews(spark, data_dir), lexicon(spark, data_dir))


def reviews_dedup(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """One row per review id of this input, which is also upserted into the staged reviews."""
    store = store or store_for(spark, data_dir, "staging")
    unique = store.read("reviews_delivered", store.write("reviews_delivered", rev.reviews_dedup(
        raw_reviews(spark, data_dir))))
    store.upsert_months("reviews_by_month", unique, ["review_id"], "date")
    return unique


def sentiment_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive and negative shares of distinct reviews per month."""
    return rev.sentiment_by_month(raw_reviews(spark, data_dir), lexicon(spark, data_dir))


def monthly_review_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reviews and reviewed listings per month."""
    return rev.monthly_review_volume(raw_reviews(spark, data_dir))


def reviewer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per guest: reviews, listings, first and last review date."""
    return rev.reviewer_activity(raw_reviews(spark, data_dir))


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct reviewers per listing."""
    return rev.approx_distinct_reviewers(raw_reviews(spark, data_dir))


def heavy_hitter_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings drawing at least 1% of all review rows."""
    return rev.heavy_hitter_listings(raw_reviews(spark, data_dir))


def approx_review_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of the positive review rate."""
    return rev.approx_review_rate_quantiles(review_rate(spark, data_dir))


# ---------------------------------------------------------------- calendar
def booked_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar rows per listing on which it is not available."""
    return _booked(spark, data_dir)


def booking_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booked days scaled to [0, 1] over all calendar listing ids."""
    return cal.booking_score(_booked(spark, data_dir))


def calendar_latest(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Latest snapshot of each night in this input, which is also upserted into the staged calendar."""
    store = store or store_for(spark, data_dir, "staging")
    latest = store.read("calendar_delivered", store.write("calendar_delivered", cal.calendar_latest(
        raw_calendar(spark, data_dir))))
    store.upsert_months("calendar_by_month", latest, ["listing_id", "date"], "date", order_by="scraped_at")
    return latest


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asking prices of each listing and night over its scrapes, and how they changed."""
    return cal.listing_price_history(raw_calendar(spark, data_dir))


def calendar_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asking-price range and mean per listing from the latest snapshot."""
    return cal.calendar_price_stats(cal.calendar_latest(raw_calendar(spark, data_dir)))


def monthly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of nights taken per month from the latest snapshot."""
    return cal.monthly_occupancy(cal.calendar_latest(raw_calendar(spark, data_dir)))


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar and review rows whose listing id is not in listings, counted per id."""
    return cleaning.orphan_rows(raw_listings(spark, data_dir), raw_calendar(spark, data_dir),
                                raw_reviews(spark, data_dir))


# ---------------------------------------------------------------- listings and features
def listing_quarantine(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Problem listings with their reasons; the raw rows go to a side table."""
    raw = raw_listings(spark, data_dir)
    store = store or store_for(spark, data_dir, "staging")
    store.publish({"listing_quarantine": cleaning.quarantined_rows(raw)})
    return cleaning.listing_quarantine(raw)


def price_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled price (luxury) and its complement (budget) per cleaned listing."""
    return features.price_scores(cleaned_listings(spark, data_dir))


def scaler_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted bounds of the price and booked-days scalings."""
    return features.scaler_bounds(cleaned_listings(spark, data_dir), _booked(spark, data_dir))


def listing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-listing feature table: price scores, review rate and booking score."""
    return _features(spark, data_dir, "positive")


def listing_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every score per cleaned listing, missing parts NULL."""
    listings = cleaned_listings(spark, data_dir)
    booked = _booked(spark, data_dir)
    return features.listing_scorecard(
        listings, features.price_scores(listings), _rates(spark, data_dir, "positive"),
        booked, cal.booking_score(booked), resp.response_score(listings))


# ---------------------------------------------------------------- rankings
def budget_results(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Per-street budget ranking, published as result table budget_results."""
    ranking = rankings.budget_ranking(_features(spark, data_dir, "positive"))
    return _published(store, spark, data_dir, "budget_results", ranking)


def luxury_results(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Per-street luxury ranking, published as result table luxury_results."""
    ranking = rankings.luxury_ranking(_features(spark, data_dir, "positive"))
    return _published(store, spark, data_dir, "luxury_results", ranking)


def budget_results_reference_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget ranking with the non-NULL-comment review rate."""
    return rankings.budget_ranking(_features(spark, data_dir, "non_null"))


def luxury_results_reference_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Luxury ranking with the non-NULL-comment review rate."""
    return rankings.luxury_ranking(_features(spark, data_dir, "non_null"))


def budget_results_canonical_street(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget ranking with spelling variants of a street merged into its canonical street."""
    feats = _features(spark, data_dir, "positive").withColumn("street", canonical_street("street"))
    return rankings.budget_ranking(feats)


def street_budget_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best budget listing of each street."""
    return rankings.street_winners(_features(spark, data_dir, "positive"), rankings.BUDGET_WEIGHTS)


def street_luxury_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best luxury listing of each street."""
    return rankings.street_winners(_features(spark, data_dir, "positive"), rankings.LUXURY_WEIGHTS)


def street_budget_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best budget listings of each street."""
    return rankings.street_top(_features(spark, data_dir, "positive"), rankings.BUDGET_WEIGHTS, 3)


def street_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per street: listing count, price range, budget and luxury winners."""
    feats = _features(spark, data_dir, "positive")
    return rankings.street_summary(
        cleaned_listings(spark, data_dir),
        rankings.street_top(feats, rankings.BUDGET_WEIGHTS, 1),
        rankings.street_top(feats, rankings.LUXURY_WEIGHTS, 1))


def street_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical street for each street spelling of the cleaned listings."""
    return rankings.street_canonical(cleaned_listings(spark, data_dir))


def approx_street_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price quartiles per street."""
    return rankings.approx_street_price_quantiles(cleaned_listings(spark, data_dir))


# ---------------------------------------------------------------- responsiveness
def response_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host responsiveness score per cleaned listing."""
    return _responses(spark, data_dir)


def response_review(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Response score beside review rate, published as result table response_review."""
    return _published(store, spark, data_dir, "response_review", _pairs(spark, data_dir, "positive"))


def response_review_reference_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response score beside the non-NULL-comment review rate."""
    return _pairs(spark, data_dir, "non_null")


def response_review_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of response score with the positive review rate."""
    return resp.correlation(_pairs(spark, data_dir, "positive"), "response_score", "review_rate")


def response_review_correlation_reference_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of response score with the non-NULL-comment review rate."""
    return resp.correlation(_pairs(spark, data_dir, "non_null"), "response_score", "review_rate")


def response_review_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """20 x 20 density grid of response score against review rate."""
    return resp.density(_pairs(spark, data_dir, "positive"), "response_score", "review_rate")


def turnover_response(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Turnover beside response score in turnover order, published as vis_rr_turnover."""
    published = _published(store, spark, data_dir, "vis_rr_turnover", _turnover(spark, data_dir))
    return resp.sort_desc(published, "total_turnover", "response_score", tiebreak="id")


def turnover_response_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of turnover with response score."""
    return resp.correlation(_turnover(spark, data_dir), "total_turnover", "response_score")


def turnover_response_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """20 x 20 density grid of turnover against response score."""
    return resp.density(_turnover(spark, data_dir), "total_turnover", "response_score")


def top_turnover_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty listings with the highest turnover."""
    return resp.top_turnover(_turnover(spark, data_dir), 20)


def host_response_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host: listings, total turnover, mean response score and review rate."""
    return resp.host_response_summary(cleaned_listings(spark, data_dir), _turnover(spark, data_dir),
                                      _rates(spark, data_dir, "positive"))


def superhost_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Superhosts against other hosts on review rate, response score and turnover."""
    return resp.superhost_comparison(cleaned_listings(spark, data_dir), _turnover(spark, data_dir),
                                     _rates(spark, data_dir, "positive"))


def response_time_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rate and rating per response-time rank."""
    return resp.response_time_satisfaction(cleaned_listings(spark, data_dir),
                                           _pairs(spark, data_dir, "positive"))


def rating_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit of rating on response score and review rate."""
    return resp.rating_regression(cleaned_listings(spark, data_dir), _pairs(spark, data_dir, "positive"))


# ---------------------------------------------------------------- market
def availability_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken series of taken and of free nights per listing in the latest calendar."""
    return market.availability_runs(cal.calendar_latest(raw_calendar(spark, data_dir)))


def host_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nights taken per host and month, and their worth at the last price asked."""
    return market.host_monthly_revenue(cleaned_listings(spark, data_dir), raw_calendar(spark, data_dir))


def comparable_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's price against the median of comparable listings in its neighbourhood."""
    return market.comparable_price_gap(cleaned_listings(spark, data_dir))


def satisfaction_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of price, size, host status, response and bookings with guests' satisfaction."""
    return market.satisfaction_factors(cleaned_listings(spark, data_dir), _rates(spark, data_dir, "positive"),
                                       _booked(spark, data_dir))


def reconstructed_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single bookings, recovered from successive calendar scrapes."""
    return stays.reconstructed_bookings(raw_calendar(spark, data_dir))


def cheapest_free_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cheapest week that a guest can still book, per street and month."""
    return stays.cheapest_free_week(cleaned_listings(spark, data_dir), cal.calendar_latest(raw_calendar(spark, data_dir)))


# ---------------------------------------------------------------- evidence
def response_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank correlations of host response with reviews and turnover, with intervals."""
    return evidence.response_evidence(cleaned_listings(spark, data_dir), _pairs(spark, data_dir, "positive"),
                                      _turnover(spark, data_dir))


def turnover_response_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level and steadiness of response over time, by tenth of hosts in turnover order."""
    return evidence.turnover_response_consistency(cleaned_listings(spark, data_dir), _turnover(spark, data_dir),
                                                  read_table(spark, data_dir, "listing_scrapes"))


# ---------------------------------------------------------------- review texts
def review_aspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """What guests praise or criticise about each listing."""
    return review_text.review_aspects(raw_reviews(spark, data_dir), lexicon(spark, data_dir))


def review_language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and share of the review text per listing and language."""
    return review_text.review_language_mix(raw_reviews(spark, data_dir), read_table(spark, data_dir, "language_words"))


def rating_by_review_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating of the listings whose reviews hold a word, against the others."""
    return review_text.rating_by_review_word(cleaned_listings(spark, data_dir), raw_reviews(spark, data_dir))


def host_response_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean review rate beside mean response score per host and month."""
    return review_text.host_response_trend(
        cleaned_listings(spark, data_dir), read_table(spark, data_dir, "listing_scrapes"),
        raw_reviews(spark, data_dir), lexicon(spark, data_dir))


# ---------------------------------------------------------------- models
def rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model of guest rating scored on every listing; flags under-performing listings and hosts."""
    frame = modeling.model_frame(cleaned_listings(spark, data_dir), listing_scorecard(spark, data_dir))
    # Stored once, so fitting and scoring don't compute the features (and sentiment) again.
    store = store_for(spark, data_dir, "staging")
    return modeling.rating_prediction(store.read("model_frame", store.write("model_frame", frame)))


def night_demand(spark: SparkSession, data_dir: str, start: str = "2024-01-01") -> DataFrame:
    """How likely each night from ``start`` on is to be taken, learned from the nights before it."""
    day = F.lit(start).cast("date")
    latest = cal.calendar_latest(raw_calendar(spark, data_dir))
    # Stored once, so that the passes of the fit don't merge the calendar again.
    store = store_for(spark, data_dir, "staging")
    history = store.read("demand_history", store.write(
        "demand_history", demand.demand_history(latest.where(F.col("date") < day))))
    return demand.night_demand(latest.where(F.col("date") >= day), history, raw_listings(spark, data_dir))


# ---------------------------------------------------------------- external scorers
def review_sentiment_external_scorer(spark: SparkSession, data_dir: str, scorer=None) -> DataFrame:
    """Review rates from labels of a caller-supplied Python scorer, run in Arrow batches.

    ``scorer`` maps a text to a polarity. Without one the native word-list scorer labels
    the reviews, whatever the size of the word list.
    """
    if scorer is None:
        return review_rate(spark, data_dir)
    reviews = spread(raw_reviews(spark, data_dir).select("review_id", "listing_id", "comments"))
    labelled = apply_text_scorer(reviews, "comments", scorer, out="polarity") \
        .withColumn("label", sentiment_label("polarity"))
    return (labelled.groupBy("listing_id")
            .agg(F.count_if(F.col("label") == "positive").alias("positive"),
                 F.count(F.lit(1)).alias("reviews"))
            .select("listing_id", (F.col("positive") / F.col("reviews")).alias("review_rate")))


# ---------------------------------------------------------------- staging and refresh
def _jdbc_target(spark: SparkSession, purpose: str):
    """A JDBC target from ``spark.lodgelens.<purpose>.jdbc.url`` (and ``.driver``, ``.user``,
    ``.password``), or None when the session names no database."""
    prefix = f"spark.lodgelens.{purpose}.jdbc."
    url = spark.conf.get(prefix + "url", None)
    if not url:
        return None
    options = {k: spark.conf.get(prefix + k, None) for k in ("driver", "user", "password")}
    return refresh.JdbcTarget(url, {k: v for k, v in options.items() if v})


def _stage_one(spark: SparkSession, data_dir: str, name: str, df: DataFrame,
               store: TableStore | None) -> DataFrame:
    store = store or store_for(spark, data_dir, "staging")
    return refresh.stage(store, {name: df}, _jdbc_target(spark, "staging"))[name]


def stage_listings(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Cleaned listings staged as Parquet (and as database table listing when configured)."""
    return _stage_one(spark, data_dir, "listing", cleaned_listings(spark, data_dir), store)


def stage_calendar(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Parsed calendar staged as Parquet (and as database table calendar when configured)."""
    return _stage_one(spark, data_dir, "calendar",
                      cleaning.clean_calendar(raw_calendar(spark, data_dir)), store)


def stage_reviews(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Reviews staged unchanged as Parquet (and as database table reviews when configured)."""
    return _stage_one(spark, data_dir, "reviews", raw_reviews(spark, data_dir), store)


def ingest(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Stage the three inputs and profile every raw column, to show damage on the way here."""
    raw = {name: read_table(spark, data_dir, name) for name in ("listings", "calendar_days", "guest_reviews")}
    store = store or store_for(spark, data_dir, "staging")
    refresh.stage(store, refresh.staged_inputs(*raw.values()), _jdbc_target(spark, "staging"))
    return union([column_profile(df, name) for name, df in raw.items()])


def full_refresh(spark: SparkSession, data_dir: str, staging: TableStore | None = None,
                 results: TableStore | None = None) -> DataFrame:
    """Stage the inputs, compute and publish the four results together; row count per table."""
    return refresh.full_refresh(
        spark, raw_listings(spark, data_dir), raw_calendar(spark, data_dir),
        raw_reviews(spark, data_dir), lexicon(spark, data_dir),
        staging or store_for(spark, data_dir, "staging"),
        results or store_for(spark, data_dir, "results"),
        _jdbc_target(spark, "staging"), _jdbc_target(spark, "results"))


def add_delivery(spark: SparkSession, data_dir: str, delivery: str, store: TableStore) -> None:
    """Bring the results in ``store`` up to date from a folder that holds only newly arrived rows."""
    incremental.add_delivery(store, delivery, raw_listings(spark, data_dir), raw_calendar(spark, data_dir),
                             raw_reviews(spark, data_dir), lexicon(spark, data_dir))


def database_round_trip(spark: SparkSession, data_dir: str, partitions: int = 8) -> DataFrame:
    """Write the staged tables to the configured database and read them back in parallel.

    Needs ``spark.lodgelens.staging.jdbc.url``. Each table is read back split
    on a numeric key (listing id or review id) into ``partitions`` ranges.
    Returns ``(table, written, read)`` row counts.
    """
    target = _jdbc_target(spark, "staging")
    if target is None:
        raise ValueError("set spark.lodgelens.staging.jdbc.url to the database to use")
    tables = {
        "listing": (cleaned_listings(spark, data_dir), "id"),
        "calendar": (cleaning.clean_calendar(raw_calendar(spark, data_dir)), "listing_id"),
        "reviews": (raw_reviews(spark, data_dir), "review_id"),
    }
    rows = []
    for name, (df, key) in tables.items():
        target.replace(df, name)
        back = read_jdbc(spark, target.url, name, target.options, partition_by=key,
                         partitions=partitions)
        rows.append(df.agg(F.count(F.lit(1)).alias("written")).select(
            F.lit(name).alias("table"), "written",
            back.agg(F.count(F.lit(1))).scalar().alias("read")))
    out = rows[0]
    for part in rows[1:]:
        out = out.unionByName(part)
    return out


# ---------------------------------------------------------------- streams
def _stream_paths(spark: SparkSession, data_dir: str, name: str):
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    root = f"{shared_dir(spark)}/lodgelens/streams/{key}/{name}"
    return st.StreamPaths(TableStore(spark, f"{root}/tables"), f"{root}/checkpoints")


def streaming_review_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-listing positive review rate kept current from the review stream."""
    paths = _stream_paths(spark, data_dir, "review_rate")
    st.stream_review_rate(st.table_stream(spark, data_dir, "guest_reviews"),
                          lexicon(spark, data_dir), paths)
    return st.jobs.review_rate_table(paths.store)


def streaming_booked_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-listing booked days kept current from the calendar stream."""
    paths = _stream_paths(spark, data_dir, "booked_days")
    st.stream_booked_days(st.table_stream(spark, data_dir, "calendar_days"), paths)
    return paths.store.read("booked_days")


def streaming_calendar_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-snapshot calendar kept current from the calendar stream."""
    paths = _stream_paths(spark, data_dir, "calendar_latest")
    st.stream_calendar_latest(st.table_stream(spark, data_dir, "calendar_days"), paths)
    return paths.store.read_months("calendar_by_month")


def streaming_daily_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reviews per day kept current from the review stream."""
    paths = _stream_paths(spark, data_dir, "daily_reviews")
    st.stream_daily_reviews(st.table_stream(spark, data_dir, "guest_reviews"), paths)
    return paths.store.read("daily_reviews")


def streaming_response_review_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response-score / review-rate correlation kept current from the review stream."""
    paths = _stream_paths(spark, data_dir, "response_review_correlation")
    st.stream_response_review_correlation(st.table_stream(spark, data_dir, "guest_reviews"),
                                          cleaned_listings(spark, data_dir),
                                          lexicon(spark, data_dir), paths)
    return paths.store.read("response_review_correlation")


def streaming_budget_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-street budget ranking kept current from the review and calendar streams."""
    paths = _stream_paths(spark, data_dir, "budget_results")
    st.stream_budget_results(st.table_stream(spark, data_dir, "guest_reviews"),
                             st.table_stream(spark, data_dir, "calendar_days"),
                             cleaned_listings(spark, data_dir), lexicon(spark, data_dir), paths)
    return paths.store.read("budget_results")
