"""Jobs on the documents of a data folder: learning splits and result columns."""

from __future__ import annotations

import hashlib
import re
import zlib

import pytest

from lodgelens.llm import jobs
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="module")
def rows(spark, folder):
    return {r["doc_id"]: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def remainder(doc_id: int, parts: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % parts


def test_language_model_learns_from_nine_tenths(spark, folder, rows):
    found = {r["doc_id"]: r for r in jobs.language_model_scores(spark, folder).collect()}
    assert found.keys() == rows.keys()
    tokens = {i: len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")) + 1 for i, r in rows.items()}
    known = sum(n for i, n in tokens.items() if remainder(i, 10))
    for i, r in found.items():
        assert r["held_out"] == (remainder(i, 10) == 0) and r["n_tokens"] == tokens[i] and r["train_tokens"] == known


def test_languages_are_learned_from_three_quarters(spark, folder, rows):
    found = {r["doc_id"]: r for r in jobs.language_predictions(spark, folder).collect()}
    assert found.keys() == rows.keys()
    learned = {r["lang"] for i, r in rows.items() if r["lang"] and remainder(i, 4) != 2}
    for i, r in found.items():
        assert r["held_out"] == (remainder(i, 4) == 2) and r["lang_pred"] in learned | {"und"} and 0 <= r["score"] <= 1


def test_documents_without_repeats_keep_their_bytes(spark, folder, rows):
    found = {r["doc_id"]: r for r in jobs.documents_without_repeated_strings(spark, folder).collect()}
    assert found.keys() == rows.keys()
    for i, r in found.items():
        data = (rows[i]["text"] or "").encode()
        assert r["n_bytes"] == len(data) and (r["n_removed"] == 0) == (r["n_spans"] == 0)
        assert (r["kept_sha256"] == hashlib.sha256(data).hexdigest()) == (r["n_removed"] == 0)
