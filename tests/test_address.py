"""Canonical streets against a plain-Python version of the same rule."""

from __future__ import annotations

import re

from lodgelens import jobs
from lodgelens.functions.address import STATE_CODES, STREET_TYPE_WORDS, canonical_street
from tests.conftest import data_root


def _python_rule(text):
    if text is None:
        return None
    words = [w for w in re.sub(r"[\W_]+", " ", text.lower()).split(" ") if w]
    if words and re.fullmatch("[0-9]{5}", words[-1]):
        words = words[:-1]
    if len(words) >= 4 and words[-1] in STATE_CODES and words[-1] not in STREET_TYPE_WORDS:
        words = words[:-1]
    return " ".join(STREET_TYPE_WORDS.get(w, w) for w in words)


def test_variants_share_a_key(spark):
    # Street spellings made up for this test.
    streets = ["Alder Street, Northhaven, MA", "Alder St, Northhaven, MA", " Alder Street  Northhaven MA ",
               "alder street, northhaven", "Alder Street, Northhaven, MA 02100", None, "", "St", "Oak Ave"]
    df = spark.createDataFrame([(s,) for s in streets], "s string")
    got = [r[0] for r in df.select(canonical_street("s")).collect()]
    assert got[:5] == ["alder street northhaven"] * 5
    assert got[5:] == [None, "", "street", "oak avenue"]


def test_scripts_accents_and_street_types_are_kept(spark):
    # Street spellings made up for this test, each with its key written by hand.
    expected = {
        "中山路": "中山路", "Улица Ленина": "улица ленина", "Élm St": "élm street", "Ålm St": "ålm street",
        "Old Mill Hill Rd": "old mill hill road", "Old Mill Hill Road": "old mill hill road",
        "Old Mill Hill Ct": "old mill hill court", "Alder St": "alder street",
        "alder street, northhaven": "alder street northhaven"}
    df = spark.createDataFrame([(s,) for s in expected], "s string")
    assert {r[0]: r[1] for r in df.select("s", canonical_street("s")).collect()} == expected


def test_matches_python_rule_on_all_streets(spark):
    folder = str(data_root() / "odd")
    rows = jobs.street_canonical(spark, folder).collect()
    assert all(r["canonical_street"] == _python_rule(r["street"]) for r in rows)
    assert sum(r["listings"] for r in rows) == jobs.cleaned_listings(spark, folder).count()


def test_canonical_budget_ranking_by_brute_force(spark):
    folder = str(data_root() / "odd")
    got = {r["id"]: (r["street"], r["position"]) for r in
           jobs.budget_results_canonical_street(spark, folder).collect()}
    rows = jobs.budget_results(spark, folder).collect()
    by_street: dict = {}
    for r in rows:
        by_street.setdefault(_python_rule(r["street"]), []).append(r)
    want = {}
    for street, members in by_street.items():
        scored = sorted(members, key=lambda r: (r["overall_score"] is None, -(r["overall_score"] or 0), r["id"]))
        for pos, r in enumerate(scored, start=1):
            want[r["id"]] = (street, pos)
    assert got == want
