"""Every stage of the corpus pipeline on odd rows. All texts are made up for these tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from lodgelens.session import run_folder

CLASHING = ("kept", "measures", "n_dropped_lines", "decoded", "fingerprint", "component_id", "_text", "copy")


@pytest.fixture(scope="module")
def prose():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(3000)]

    def write(n: int) -> str:
        return "\n".join(" ".join(rng.choices(words, k=12)) + "." for _ in range(n))
    return write


@pytest.fixture(scope="module")
def folder(spark, prose):
    path = run_folder(spark, "tests")
    item = prose(3).replace("\n", " ")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, item


def stage(name, spark, folder, rows):
    """Texts by id after one stage; also checks that clashing columns pass through."""
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING)
    docs = spark.createDataFrame([(i, t, "en", s, None if t is None else len(t), *CLASHING) for i, t, s in rows], schema).repartition(3)
    found = dict(corpus_pipeline.STAGES)[name](spark, docs, folder[0])
    rows = found.collect()
    assert all(r[c] == c for r in rows for c in CLASHING)
    assert name == "byte-level BPE" or found.columns == docs.columns
    return sorted(((r["doc_id"], r["text"]) for r in rows), key=repr), rows


def test_quality_rules_reject_bad_rows_alone(spark, folder, prose):
    good = [(i, prose(10), "s") for i in range(30)] + [(None, prose(10), None), (40, prose(4000), "s")]
    bad = [(50, None, "s"), (51, "", "s"), (52, "too short", None), (None, "again and again " * 50, "s")]
    kept, _ = stage("quality rules", spark, folder, good + good[:1] + bad)
    assert not {t for _, t, _ in bad} & {t for _, t in kept}
    assert len(kept) >= 30 and (None, good[30][1]) in kept


def test_repeated_lines_go_and_lengths_follow(spark, folder, prose):
    texts = [(i, f"Read our terms of use.\n{prose(3)}", "s") for i in range(20)] + [(None, None, "s"), (21, "", None), (None, "Only here.", "s")]
    kept, rows = stage("line dedup", spark, folder, texts)
    assert kept == sorted(((i, t and t.replace("Read our terms of use.\n", "")) for i, t, _ in texts), key=repr)
    assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in rows)


def test_one_near_copy_stays_and_rows_without_id_come_last(spark, folder, prose):
    a, b, c = prose(10), prose(10), prose(3000)
    kept, _ = stage("near-duplicates", spark, folder, [
        (3, a, "s"), (2, a, "t"), (None, a, "s"), (None, b, "s"), (None, b, None), (7, None, "s"), (6, "", "s"), (None, " ", "s"), (9, c, "s")])
    assert kept == sorted([(2, a), (None, b), (6, ""), (9, c)], key=repr)


def test_documents_with_benchmark_text_go(spark, folder, prose):
    clean = [(1, prose(5), "s"), (None, prose(5), "s"), (1, None, "s"), (2, "", None), (3, prose(3000), "s")]
    leaks = [(4, f"{prose(2)} {folder[1]}", "s"), (None, f"{folder[1]} {prose(2000)}", "s")]
    kept, _ = stage("decontamination", spark, folder, clean + leaks)
    assert kept == sorted(((i, t) for i, t, _ in clean), key=repr)


def test_encoding_restores_every_text(spark, folder, prose):
    texts = [(1, prose(3), "s"), (1, prose(3), "s"), (None, None, None), (2, "", "s"), (3, "é\x00🙂 \n\n", "s"), (4, prose(3000), "s")]
    kept, rows = stage("byte-level BPE", spark, folder, texts)
    assert kept == sorted(((i, t) for i, t, _ in texts), key=repr) and all(r["restored"] for r in rows)
