"""A hand-checked set of eight listings, in both review-rate modes.

Cleaning drops listings 6 (no space) and 7 (no property type) and merges the
two spellings of Elm St. Listing 8 sets the price maximum and orphan 99 the
booked-days maximum, although the joins remove both. Listings 4 and 5 tie.
"""

from __future__ import annotations

import pytest

from lodgelens.plans import calendar as cal
from lodgelens.plans import cleaning, features, rankings, responsiveness as resp, reviews as rev

# Listings, calendar rows and reviews below are made up for this test.
LISTINGS = [
    (1, "Loft, sunny", "Elm St, Northhaven", "Apartment", "x", "$150.00", "t", "within an hour", "100%"),
    (2, "Suite", "Elm St, Northhaven", "House", "x", "$1,050.00", "f", "within a day", "80%"),
    (3, "Room", "Elm St Northhaven", "Apartment", "x", "$50.00", None, "N/A", "N/A"),
    (4, "Twin A", "Oak St", "Condo", "x", "$300.00", "f", "within a few hours", "90%"),
    (5, "Twin B", "Oak St", "Condo", "x", "$300.00", "f", "a few days or more", "50%"),
    (6, "No space", "Oak St", "House", None, "$5,000.00", "t", "within an hour", "100%"),
    (7, "No type", "Oak St", None, "x", "$10.00", "f", "within a day", "70%"),
    (8, "Unreviewed", "Oak St", "House", "x", "$2,050.00", "f", None, "60%"),
]
LISTING_SCHEMA = ("id bigint, name string, street string, property_type string, space string, "
                  "price string, host_is_superhost string, host_response_time string, "
                  "host_response_rate string")
CALENDAR = [(1, "f"), (1, "f"), (1, "t"), (2, "f"), (2, "t"), (3, "t"), (4, "f"), (4, "f"), (4, None),
            (5, "f"), (5, "f"), (5, "f"), (8, "t"), (99, "f"), (99, "f"), (99, "f"), (99, "f")]
REVIEWS = [(1, "Good location."), (1, "Not bad!"), (1, "Not good."), (1, None),
           (2, "Great host, very clean flat."), (3, "We stayed two nights."),
           (3, "Dirty room, terrible host."), (4, "Good location."), (4, None), (5, "Good location."),
           (5, None), (6, "Good location.")]
# A small word list for these cases (weights in hundredths, intensifier in tenths).
LEXICON = [("great", "polarity", 80), ("good", "polarity", 60), ("clean", "polarity", 40),
           ("bad", "polarity", -60), ("dirty", "polarity", -60), ("terrible", "polarity", -100),
           ("very", "intensifier", 13), ("not", "negator", None), ("never", "negator", None),
           ("no", "negator", None)]

EXPECTED = {
    # id: lux_price, booking_score, {mode: (rate, budget score, budget pos, luxury score, luxury pos)}
    1: (0.05, 0.5, {"positive": (0.5, 10.5, 1, 1.05, 2), "non_null": (0.75, 10.75, 2, 1.3, 2)}),
    2: (0.5, 0.25, {"positive": (1.0, 6.25, 3, 1.75, 1), "non_null": (1.0, 6.25, 3, 1.75, 1)}),
    3: (0.0, 0.0, {"positive": (0.0, 10.0, 2, 0.0, 3), "non_null": (1.0, 11.0, 1, 1.0, 3)}),
    4: (0.125, 0.75, {"positive": (0.5, 10.0, 1, 1.375, 1), "non_null": (0.5, 10.0, 1, 1.375, 1)}),
    5: (0.125, 0.75, {"positive": (0.5, 10.0, 2, 1.375, 2), "non_null": (0.5, 10.0, 2, 1.375, 2)}),
}
RESPONSE = {1: 400, 2: 160, 3: None, 4: 270, 5: 50}
TURNOVER = [(2, 105000), (4, 90000), (5, 90000), (1, 30000), (3, 0)]
CORRELATION = {"positive": -0.266864, "non_null": 0.139365}


@pytest.fixture
def golden(spark):
    raw = spark.createDataFrame(LISTINGS, LISTING_SCHEMA)
    calendar = spark.createDataFrame(
        [(i, a, "$65.00" if a == "t" else None) for i, a in CALENDAR],
        "listing_id bigint, available string, price string")
    reviews = spark.createDataFrame(REVIEWS, "listing_id bigint, comments string")
    lexicon = spark.createDataFrame(LEXICON, "word string, kind string, weight int")
    return cleaning.clean_listings(raw), calendar, reviews, lexicon


@pytest.mark.parametrize("mode", ["positive", "non_null"])
def test_rankings(golden, mode):
    listings, calendar, reviews, lexicon = golden
    rates = rev.review_rate(reviews, lexicon if mode == "positive" else None, mode)
    feats = features.listing_features(features.price_scores(listings), rates,
                                      cal.booking_score(cal.booked_days(calendar)))
    got = {r["id"]: r for r in feats.collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    for i, (lux, booking, modes) in EXPECTED.items():
        assert got[i]["lux_price"] == pytest.approx(lux)
        assert got[i]["booking_score"] == pytest.approx(booking)
        assert got[i]["review_rate"] == pytest.approx(modes[mode][0])
    budget = {r["id"]: r for r in rankings.budget_ranking(feats).collect()}
    luxury = {r["id"]: r for r in rankings.luxury_ranking(feats).collect()}
    for i, (_, _, modes) in EXPECTED.items():
        _, b_score, b_pos, l_score, l_pos = modes[mode]
        assert budget[i]["overall_score"] == pytest.approx(b_score)
        assert budget[i]["position"] == b_pos
        assert luxury[i]["overall_score"] == pytest.approx(l_score)
        assert luxury[i]["position"] == l_pos
    assert {r["street"] for r in budget.values()} == {"Elm St Northhaven", "Oak St"}


@pytest.mark.parametrize("mode", ["positive", "non_null"])
def test_responsiveness(golden, mode):
    listings, calendar, reviews, lexicon = golden
    rates = rev.review_rate(reviews, lexicon if mode == "positive" else None, mode)
    responses = resp.response_score(listings)
    pairs = resp.response_review(responses, rates)
    assert {r["id"]: r["response_score"] for r in pairs.collect()} == RESPONSE
    corr = resp.correlation(pairs, "response_score", "review_rate").first()["correlation"]
    assert corr == pytest.approx(CORRELATION[mode], abs=1e-6)
    turnover = resp.turnover_response(listings, cal.booked_days(calendar), responses, reviews)
    assert [(r["id"], r["total_turnover"]) for r in turnover.collect()] == TURNOVER


def test_winners_and_cleaning(golden):
    listings, calendar, reviews, lexicon = golden
    assert sorted(r["id"] for r in listings.collect()) == [1, 2, 3, 4, 5, 8]
    assert {r["id"]: r["price"] for r in listings.collect()}[2] == 105000
    rates = rev.review_rate(reviews, lexicon, "positive")
    feats = features.listing_features(features.price_scores(listings), rates,
                                      cal.booking_score(cal.booked_days(calendar)))
    winners = rankings.street_winners(feats, rankings.BUDGET_WEIGHTS)
    assert {r["street"]: r["id"] for r in winners.collect()} == {"Elm St Northhaven": 1, "Oak St": 4}
    assert "position" not in winners.columns
