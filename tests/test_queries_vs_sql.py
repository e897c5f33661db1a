"""Every query with reference SQL equals it, row for row, on two inputs.

The inputs are the sf0.01 tables and the small odd-rows copy (nulls, repeated
rows, repeated keys). The reference SQL sits beside each query's code.
"""

from __future__ import annotations

import pytest

from lodgelens import jobs
from lodgelens.plans import (
    calendar, cleaning, evidence, features, market, rankings, responsiveness, review_text, reviews, stays,
)
from tests.conftest import data_root, duck, same_bag, spark_rows, sql_result

CASES = {
    "review_sentiment": (jobs.review_sentiment, reviews.REVIEW_SENTIMENT_SQL),
    "review_rate": (jobs.review_rate, reviews.REVIEW_RATE_SQL),
    "review_rate_reference": (jobs.review_rate_reference, reviews.REVIEW_RATE_REFERENCE_SQL),
    "listing_sentiment_mix": (jobs.listing_sentiment_mix, reviews.LISTING_SENTIMENT_MIX_SQL),
    "sentiment_by_month": (jobs.sentiment_by_month, reviews.SENTIMENT_BY_MONTH_SQL),
    "monthly_review_volume": (jobs.monthly_review_volume, reviews.MONTHLY_REVIEW_VOLUME_SQL),
    "reviewer_activity": (jobs.reviewer_activity, reviews.REVIEWER_ACTIVITY_SQL),
    "approx_distinct_reviewers": (jobs.approx_distinct_reviewers, reviews.APPROX_DISTINCT_REVIEWERS_SQL),
    "heavy_hitter_listings": (jobs.heavy_hitter_listings, reviews.HEAVY_HITTER_LISTINGS_SQL),
    "booked_days": (jobs.booked_days, calendar.BOOKED_DAYS_SQL),
    "booking_score": (jobs.booking_score, calendar.BOOKING_SCORE_SQL),
    "calendar_price_stats": (jobs.calendar_price_stats, calendar.CALENDAR_PRICE_STATS_SQL),
    "listing_price_history": (jobs.listing_price_history, calendar.LISTING_PRICE_HISTORY_SQL),
    "monthly_occupancy": (jobs.monthly_occupancy, calendar.MONTHLY_OCCUPANCY_SQL),
    "orphan_rows": (jobs.orphan_rows, cleaning.ORPHAN_ROWS_SQL),
    "listing_quarantine": (jobs.listing_quarantine, cleaning.LISTING_QUARANTINE_SQL),
    "price_scores": (jobs.price_scores, features.PRICE_SCORES_SQL),
    "scaler_bounds": (jobs.scaler_bounds, features.SCALER_BOUNDS_SQL),
    "listing_features": (jobs.listing_features, features.LISTING_FEATURES_SQL),
    "listing_scorecard": (jobs.listing_scorecard, features.LISTING_SCORECARD_SQL),
    "budget_results": (jobs.budget_results, rankings.BUDGET_RESULTS_SQL),
    "luxury_results": (jobs.luxury_results, rankings.LUXURY_RESULTS_SQL),
    "budget_results_reference_rate": (jobs.budget_results_reference_rate,
                                      rankings.BUDGET_RESULTS_REFERENCE_RATE_SQL),
    "luxury_results_reference_rate": (jobs.luxury_results_reference_rate,
                                      rankings.LUXURY_RESULTS_REFERENCE_RATE_SQL),
    "street_budget_winners": (jobs.street_budget_winners, rankings.STREET_BUDGET_WINNERS_SQL),
    "street_luxury_winners": (jobs.street_luxury_winners, rankings.STREET_LUXURY_WINNERS_SQL),
    "street_budget_top3": (jobs.street_budget_top3, rankings.STREET_BUDGET_TOP3_SQL),
    "street_summary": (jobs.street_summary, rankings.STREET_SUMMARY_SQL),
    "response_score": (jobs.response_score, responsiveness.RESPONSE_SCORE_SQL),
    "response_review": (jobs.response_review, responsiveness.RESPONSE_REVIEW_SQL),
    "response_review_reference_rate": (jobs.response_review_reference_rate,
                                       responsiveness.RESPONSE_REVIEW_REFERENCE_RATE_SQL),
    "response_review_correlation": (jobs.response_review_correlation,
                                    responsiveness.RESPONSE_REVIEW_CORRELATION_SQL),
    "response_review_correlation_reference_rate": (
        jobs.response_review_correlation_reference_rate,
        responsiveness.RESPONSE_REVIEW_CORRELATION_REFERENCE_RATE_SQL),
    "response_review_density": (jobs.response_review_density,
                                responsiveness.RESPONSE_REVIEW_DENSITY_SQL),
    "turnover_response": (jobs.turnover_response, responsiveness.TURNOVER_RESPONSE_SQL),
    "turnover_response_correlation": (jobs.turnover_response_correlation,
                                      responsiveness.TURNOVER_RESPONSE_CORRELATION_SQL),
    "turnover_response_density": (jobs.turnover_response_density,
                                  responsiveness.TURNOVER_RESPONSE_DENSITY_SQL),
    "top_turnover_listings": (jobs.top_turnover_listings, responsiveness.TOP_TURNOVER_LISTINGS_SQL),
    "host_response_summary": (jobs.host_response_summary, responsiveness.HOST_RESPONSE_SUMMARY_SQL),
    "superhost_comparison": (jobs.superhost_comparison, responsiveness.SUPERHOST_COMPARISON_SQL),
    "response_time_satisfaction": (jobs.response_time_satisfaction,
                                   responsiveness.RESPONSE_TIME_SATISFACTION_SQL),
    "availability_runs": (jobs.availability_runs, market.AVAILABILITY_RUNS_SQL),
    "host_monthly_revenue": (jobs.host_monthly_revenue, market.HOST_MONTHLY_REVENUE_SQL),
    "comparable_price_gap": (jobs.comparable_price_gap, market.COMPARABLE_PRICE_GAP_SQL),
    "satisfaction_factors": (jobs.satisfaction_factors, market.SATISFACTION_FACTORS_SQL),
    "review_language_mix": (jobs.review_language_mix, review_text.REVIEW_LANGUAGE_MIX_SQL),
    "rating_by_review_word": (jobs.rating_by_review_word, review_text.RATING_BY_REVIEW_WORD_SQL),
    "host_response_trend": (jobs.host_response_trend, review_text.HOST_RESPONSE_TREND_SQL),
    "review_aspects": (jobs.review_aspects, review_text.REVIEW_ASPECTS_SQL),
    "reconstructed_bookings": (jobs.reconstructed_bookings, stays.RECONSTRUCTED_BOOKINGS_SQL),
    "cheapest_free_week": (jobs.cheapest_free_week, stays.CHEAPEST_FREE_WEEK_SQL),
    "response_evidence": (jobs.response_evidence, evidence.RESPONSE_EVIDENCE_SQL),
    "turnover_response_consistency": (jobs.turnover_response_consistency, evidence.TURNOVER_RESPONSE_CONSISTENCY_SQL),
    "stage_listings": (jobs.stage_listings, cleaning.STAGE_LISTINGS_SQL),
    "stage_calendar": (jobs.stage_calendar, cleaning.STAGE_CALENDAR_SQL),
    "stage_reviews": (jobs.stage_reviews, cleaning.STAGE_REVIEWS_SQL),
    "reviews_dedup": (jobs.reviews_dedup, reviews.REVIEWS_DEDUP_SQL),
    "calendar_latest": (jobs.calendar_latest, calendar.CALENDAR_LATEST_SQL),
}

INPUTS = ["sf0.01", "odd"]


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("inputs", INPUTS)
def test_query_equals_reference_sql(spark, name, inputs):
    folder = data_root() / inputs
    if not folder.exists():
        pytest.skip(f"no {inputs} tables")
    job, sql = CASES[name]
    got = job(spark, str(folder))
    columns, expected = sql_result(duck(str(folder)), sql)
    assert list(got.columns) == columns
    assert same_bag(spark_rows(got), expected)


def test_turnover_order_is_part_of_the_result(spark):
    folder = str(data_root() / "sf0.01")
    got = [r["id"] for r in jobs.turnover_response(spark, folder).collect()]
    expected = [r[0] for r in duck(folder).execute(responsiveness.TURNOVER_RESPONSE_SQL).fetchall()]
    assert got == expected
