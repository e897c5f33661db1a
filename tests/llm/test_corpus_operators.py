"""Corpus operators against brute force, on small texts made up for these tests."""

from __future__ import annotations

import collections
import functools
import itertools
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lodgelens.llm import (byte_bpe, chunks, decontamination, language_model, languages, lines, quality, simhash,
                           suffixes, urls, word_counts)
from lodgelens.llm.components import connected_components

ODD = [None, "", " \n\t", "one", "a b c", "\x00 zéro 日本語 🙂", "same words here again " * 40, "x" * 3000]


def texts(seed: int = 1, n: int = 60) -> list[str | None]:
    """Made-up prose with repeated passages, near copies and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(400)]
    plain = [" ".join(rng.choices(words, k=rng.randint(60, 200))) for _ in range(n)]
    passage = " ".join(rng.choices(words, k=60))
    copies = [plain[0], plain[0], plain[1] + " tail", plain[2][:300] + passage + plain[3][:200], passage]
    return [*plain, *copies, *ODD, *ODD]


def frame(spark, values, **more):
    """Rows (doc_id, text, lang, source) and a column whose name an operator may use itself."""
    rows = [(i, t, ("en", "fr", None)[i % 3], "s0" if i % 4 else None, "own") for i, t in enumerate(values)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score string").repartition(3)


@pytest.fixture(scope="module")
def docs(spark):
    return frame(spark, texts())


@pytest.fixture(scope="module")
def none(spark):
    return frame(spark, []).limit(0)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_bpe_matches_tiktoken_and_restores_the_bytes(docs, none):
    import tiktoken
    ranks = {p: i for i, p in enumerate(byte_bpe.vocabulary())}
    plain = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode_bpe(byte_bpe.encode_bpe(docs)).collect()
    for r in rows:
        assert np.frombuffer(r["token_ids"], "<u4").tolist() == plain.encode_ordinary(r["text"] or "")
        assert bytes(r["decoded"]) == (r["text"] or "").encode() and r["score"] == "own"
    assert byte_bpe.encode_bpe(none).count() == 0


def test_bpe_splits_as_its_pattern_says_and_remembers_across_tasks():
    import regex
    split, rng = regex.compile(byte_bpe.SPLIT_PATTERN).findall, random.Random(3)
    every = [chr(c) for c in range(0x11000) if not 0xD800 <= c < 0xE000]
    mixed = ["".join(rng.choices("aZé9² \n\t\x1c\x85\u3000'’.slrevd日🙂"[:20 + i % 3], k=40)) for i in range(3000)]
    for text in [*mixed, *(f"a{c} {c}{c}1{c}  {c}'s{c}\n{c}" for c in every)]:
        assert byte_bpe.text_splitter()(text) == split(text), ascii(text)
    assert byte_bpe.text_encoder(tuple(byte_bpe.vocabulary())) is byte_bpe.text_encoder(tuple(byte_bpe.vocabulary()))


def test_counting_merges_each_sequence_a_few_times_only(monkeypatch):
    blocks = [np.random.default_rng(i).integers(0, 60_000, 2_000) for i in range(200)]
    merge, sizes = language_model._merged, []
    monkeypatch.setattr(language_model, "_merged", lambda grams, n: sizes.append(sum(map(len, grams))) or merge(grams, n))
    monkeypatch.setattr(language_model, "BLOCK", 2_000)
    grams, counts = language_model.count_grams(blocks)
    expected = np.unique(np.concatenate(blocks), return_counts=True)
    assert np.array_equal(grams, expected[0]) and np.array_equal(counts, expected[1])
    assert sum(sizes) < 3 * sum(map(len, blocks))
    assert [len(a) for a in language_model.count_grams([])] == [0, 0]


def test_components_of_chains_and_stars(spark):
    links = [(i + 1, i) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    found = {r["node"]: r["component"] for r in
             connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_near_duplicates_equal_all_pairs(docs, none):
    rows = by_id(simhash.near_duplicate_groups(docs))
    prints = {i: int(r["fingerprint"], 16) for i, r in rows.items()}
    group = {i: i for i in rows}
    for _ in rows:
        for i in rows:
            group[i] = min(group[j] for j in rows if (prints[i] ^ prints[j]).bit_count() <= 4)
    assert {i: r["component_id"] for i, r in rows.items()} == group
    assert simhash.near_duplicate_groups(none).count() == 0
    assert sorted(simhash.drop_near_duplicates(docs).columns) == sorted(docs.columns)


def counts(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = list(zip(words, words[1:], words[2:]))
    times = collections.Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    held = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(held) - len(set(held)), len(covered)


def test_quality_counts_and_verdicts(docs, none):
    measured = quality.measure(docs)
    judged = quality.judge(measured, quality.usual_limits(measured)).select(
        "doc_id", "text", "kept", "measures.*").collect()
    for r in judged:
        expected = counts(r["text"])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected
        assert not r["kept"] or (expected[0] >= 50 and 2 * expected[4] <= expected[0])
    assert sum(r["kept"] for r in judged) >= 55
    assert quality.keep_good_texts(none).count() == 0


@pytest.mark.parametrize("copied, sources", [(True, 3), (False, 3), (True, 1)])
def test_much_junk_in_one_source_does_not_become_usual(spark, copied, sources):
    """Made-up prose; a third of one source is symbol-heavy junk, copied or each its own."""
    rng = random.Random(8)

    def text(junk: bool, seed: int) -> str:
        own = random.Random(0 if copied and junk else seed)
        words = ["".join(own.choices("abcdefghijklmnop", k=own.randint(3, 8))) for _ in range(70)]
        return " ".join(w + "#$|"[:own.randint(2, 3)] if junk else w for w in words)

    rows = [(i, text(i % (3 * sources) == 0, rng.random()), "en", f"s{i % sources}", i % (3 * sources) == 0)
            for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, junk boolean")
    kept = quality.keep_good_texts(docs).groupBy("junk").count().collect()
    assert {r["junk"]: r["count"] for r in kept} == {False: 900 - 300 // sources}


def test_boilerplate_goes_and_other_lines_stay(spark, none):
    pages = frame(spark, [f"menu\nstory {i}\n\nend {i}" for i in range(20)] + [None, "", "menu"])
    cleaned = by_id(lines.drop_lines(pages, lines.boilerplate_lines(pages)))
    assert [cleaned[i]["text"] for i in (0, 1, 20, 21, 22)] == ["story 0\n\nend 0", "story 1\n\nend 1", None, "", ""]
    assert cleaned[1]["n_dropped_lines"] == 1 and cleaned[20]["n_dropped_lines"] == 0
    assert lines.drop_lines(none, lines.boilerplate_lines(none)).count() == 0


def test_lines_on_a_few_percent_of_a_large_host_are_boilerplate(spark):
    """Made-up pages: a line on 3 % of them goes, one on four pages and a page with many copies stay."""
    pages = frame(spark, [f"story {i}" + "\nfooter" * (i % 33 == 0) + "\nrare" * (i < 4) for i in range(400)]
                  + ["copied page\nits end"] * 40).withColumn("source", F.lit("large"))
    cleaned = by_id(lines.drop_lines(pages, lines.boilerplate_lines(pages)))
    assert cleaned[0]["text"] == "story 0\nrare" and cleaned[33]["text"] == "story 33"
    assert cleaned[400]["text"] == "copied page\nits end"


def test_url_rules_and_classifier(spark):
    cases = [("HTTP://Www.Site.ORG/a?b", "org/", "allow"), ("http://x.example.org/es/1", "example.org/es/", "block"),
             ("http://best-casino-bets.example.com/en/2", None, "block"), ("http://riverton.example.com/en/2", None, "allow"),
             ("http://notorg/a", None, None), (None, None, None), ("no scheme", None, None)]
    pages = spark.createDataFrame([(i, c[0], "own") for i, c in enumerate(cases)], "page_id long, url string, score string")
    model = urls.train_url_classifier(urls.labelled_urls(spark))
    found = {r["page_id"]: r for r in urls.judge_urls(pages, ["org/"], ["example.org/es/"], model).collect()}
    for i, (_, rule, verdict) in enumerate(cases):
        assert found[i]["rule"] == rule and (verdict is None or found[i]["verdict"] == verdict)
    assert (found[0]["host"], found[0]["path"]) == ("www.site.org", "/a") and found[5]["host"] == found[6]["path"] == ""


# Made-up names of unwanted and ordinary sites, which share no word with the labelled ones.
UNSEEN_BLOCKED = """gamblers-den pokies-megawin bookmakers pharma-tabs viagras pornhouse camgirls naked-babes loanshark bitcoins
replicas crackz adserving popups linkfarms spammy casinos sexcams escorts lotto trackers hotties moneymaker profits""".split()
UNSEEN_ALLOWED = """botanical-society tramway seabirds cathedral-bells beekeepers violin-makers handball-union vineyards tribune
senate-records nurses bakers-guild geography zoology watercolours planetarium playground embroidery telescope canal-boats
midwives algebra cyclists songbook""".split()


def test_url_classifier_on_sites_with_unseen_names(spark):
    cases = [(f"https://{name}.example/en/4", verdict) for verdict, names in (("block", UNSEEN_BLOCKED), ("allow", UNSEEN_ALLOWED))
             for name in names]
    known = {*urls.UNWANTED_WORDS.split(), *urls.ORDINARY_WORDS.split(), *urls.COMMON_WORDS}
    assert not known & {word for url, _ in cases for word in re.findall("[a-z]+", url.split("/")[2])}
    found = urls.judge_urls(spark.createDataFrame(cases, "url string, expected string"), [], [],
                            urls.train_url_classifier(urls.labelled_urls(spark)))
    assert found.where("verdict = expected").count() >= 0.7 * len(cases)


def test_benchmark_passages_are_found_despite_substitutions(spark, none):
    plain = texts(5, 12)
    item = plain[0].split()[:40]
    changed = [w if i % 9 else "other" for i, w in enumerate(item)]
    docs = frame(spark, [*texts(6, 12), "before " + " ".join(item), "Here: " + ", ".join(changed).upper()])
    n = docs.count()
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short"), (1, " ".join(item))],
                                  "item_id long, text string")
    found = decontamination.benchmark_overlaps(docs, items)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(n - 2, 1), (n - 1, 1)}
    assert decontamination.drop_contaminated(docs, items).count() == n - 2
    assert decontamination.benchmark_overlaps(none, items).count() == 0


def test_short_items_and_documents_without_id_are_searched(spark):
    """Made-up items of one to seven tokens, and documents that hold them or only parts of them."""
    items = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "zirconium"), (3, "a b c d e f"), (4, "g h i j k l m"),
                                   (None, "an item without id")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "he asked: who wrote Hamlet"), (2, "who wrote it, Hamlet"), (3, "of zirconium."),
                                  (4, "x a b c d e f x"), (5, "a b c d e x f"), (6, "g h i j k l m"), (None, "so who wrote hamlet"),
                                  (None, "nothing"), (7, "here is an item without id")], "doc_id long, text string")
    found = decontamination.benchmark_overlaps(docs, items).collect()
    assert {(r["doc_id"], r["item_id"], r["start"], r["n_tokens"]) for r in found} == {
        (1, 1, 2, 3), (3, 2, 1, 1), (4, 3, 1, 6), (6, 4, 0, 7)}
    left = decontamination.drop_contaminated(docs, items).collect()
    assert {(r["doc_id"], r["text"]) for r in left} == {(2, "who wrote it, Hamlet"), (5, "a b c d e x f"), (None, "nothing")}


def test_all_allowed_substitutions_in_short_items_are_found(spark):
    # Items of made-up words, and every copy of them with as many other words as are allowed.
    items = {n: [f"i{n}w{k}" for k in range(n)] for n in (7, 8, 10, 12, 15, 16, 20)}
    copies = [(n, " ".join("x" if k in out else w for k, w in enumerate(words)))
              for n, words in items.items() for out in itertools.combinations(range(n), n // 5)]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(copies)], "doc_id long, text string").repartition(4)
    benchmark = spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.benchmark_overlaps(docs, benchmark).collect()}
    assert found == {(i, n) for i, (n, _) in enumerate(copies)}


def test_stretches_hold_no_bad_window_and_a_shared_opening_drops_each_document(spark, monkeypatch):
    words = [f"w{k}" for k in range(70)]
    broken = " ".join([*words[:25], *["other"] * 10, *words[35:]])
    found = decontamination.benchmark_overlaps(frame(spark, [broken]), spark.createDataFrame(
        [(1, " ".join(words))], "item_id long, text string")).first()
    assert (found["start"], found["n_tokens"], found["n_equal"]) == (31, 39, 35)

    opening = " ".join(f"o{k}" for k in range(30))
    docs = spark.createDataFrame([(i, f"{opening} d{i} " * 2) for i in range(40)] + [(40, "clean text"), (None, None)],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, f"{opening} b{i} c{i}") for i in range(50)], "item_id long, text string")
    rows, compare = [], decontamination._compared
    monkeypatch.setattr(decontamination, "_compared", lambda *a: rows.append(compare(*a)) or rows[-1])
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert [r["doc_id"] for r in kept.orderBy("doc_id").collect()] == [None, 40]
    assert rows[0].count() < 40 * 10 and rows[1].count() == 0


def kept_bytes(df):
    return {r["doc_id"]: bytes(r["kept"]) for r in df.collect()}


def test_repeated_strings_equal_brute_force(docs, none):
    expected, seen = {}, set()
    for r in sorted(docs.collect(), key=lambda r: r["doc_id"]):
        data = (r["text"] or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = True
            seen.add(data[i:i + 100])
        expected[r["doc_id"]] = np.frombuffer(data, np.uint8)[~gone].tobytes()
    assert kept_bytes(chunks.cut_spans(docs, suffixes.repeated_spans(docs))) == expected
    assert kept_bytes(chunks.cut_spans(docs, suffixes.repeated_spans(docs, bucket_rows=300))) == expected
    assert suffixes.repeated_spans(none).count() == 0


def test_more_suffixes_give_more_buckets_not_larger_ones(spark):
    def cut(batches):
        for b in batches:
            ids = b.column(0).to_numpy()
            # A third of the suffixes are equal.
            strings = [b"same" * 25 if i % 3 == 0 else b"%099d" % (i * 7919 % 100_003) + b"\0" for i in ids.tolist()]
            yield pa.RecordBatch.from_pydict({"doc": ids, "start": ids, "number": ids, "anchor": ids,
                                              "suffix": pa.array(strings, pa.binary())})

    for n in (6_000, 24_000):
        buckets = suffixes.in_buckets(spark.range(n), cut, n, 1_000)
        rows = [(r["part"], bytes(r["suffix"]), r["doc"]) for r in buckets.withColumn("part", F.spark_partition_id()).collect()]
        sizes = collections.Counter(part for part, *_ in rows)
        assert len(sizes) == n // 1_000 and max(sizes.values()) < 1_500
        assert [r[0] for r in sorted(rows, key=lambda r: r[1:])] == sorted(r[0] for r in rows)


def test_sorting_a_bucket_takes_little_more_memory_than_its_suffixes():
    """Suffixes of all lengths, some the beginning of others or ending in zeros, are sorted where they are."""
    chance = random.Random(5)
    some = [chance.randbytes(chance.randint(100, 168)) for _ in range(5_000)]
    some += [s[:100] for s in some[:500]] + [s[:100] + bytes(i % 9) for i, s in enumerate(some[:500])]
    strings = chance.choices(some, k=40_000)
    docs = chance.sample(range(10 ** 9), len(strings))
    batches = [pa.RecordBatch.from_pydict({
        "doc": docs[i:i + 10_000], "start": [7] * 10_000, "number": [1] * 10_000, "anchor": [0] * 10_000,
        "suffix": pa.array(strings[i:i + 10_000], pa.binary())}) for i in range(0, len(strings), 10_000)]
    size, before = sum(map(len, strings)), pa.total_allocated_bytes()
    tracemalloc.start()
    found = suffixes._sort_bucket(iter(batches))
    first = next(found)
    taken = tracemalloc.get_traced_memory()[1] + pa.total_allocated_bytes() - before
    tracemalloc.stop()
    assert taken < 3 * size
    rows = pa.Table.from_batches([first, *found])
    expected = sorted(zip(strings, docs))
    assert rows["doc"].to_pylist() == [doc for _, doc in expected]
    later = [i > 0 and s == expected[i - 1][0] for i, (s, _) in enumerate(expected)]
    assert rows["later"].to_pylist() == later
    assert rows["suffix"].to_pylist() == [None if again and i < len(later) - 1 else s
                                          for i, (again, (s, _)) in enumerate(zip(later, expected))]


def test_only_repeating_windows_are_kept_however_many_there_are(spark):
    """Differing suffixes are cut to the windows that they share, with few and with many hashes in a partition."""
    chance = random.Random(7)
    shared = [chance.randbytes(120) for _ in range(30)]
    rows, expected = [], set()
    for i in range(3_000):
        suffix = chance.randbytes(168)
        if i < 90:
            at = i % 40
            suffix = suffix[:at] + shared[i % 30] + suffix[at + 120:]
            expected.add((i, 1_000 + at, 21, shared[i % 30]))
        rows.append((i, 1_000, 69, 0, suffix))
    found = spark.createDataFrame(rows, suffixes.SUFFIX)
    for part_windows in (500, 1 << 20):
        kept = {(r["doc"], r["start"], r["number"], bytes(r["suffix"]))
                for r in suffixes.repeating_parts(found, 100, part_windows).collect()}
        # Of the 203,000 other windows a few share the 32 bits that are compared.
        assert expected <= kept and sum(r[2] for r in kept - expected) < 30
    assert suffixes.repeating_parts(found.limit(0), 100, 500).count() == 0


def test_chunks_catch_copies_and_shifted_passages(docs, none):
    rows = by_id(docs)
    left = kept_bytes(chunks.cut_spans(docs, chunks.repeated_spans(docs)))
    assert all(left[i] == rows[i]["text"].encode() for i in range(60))
    assert left[60] == left[61] == b"" and len(left[62]) < 100 and len(left[64]) < len(rows[64]["text"]) / 2
    assert chunks.repeated_spans(none).count() == 0


def test_cuts_are_the_lowest_hashes_around(docs):
    data = random.Random(3).randbytes(4000)
    ends = set(chunks.cuts(data).tolist())
    assert {e + 500 for e in ends if e > 60} <= {*chunks.cuts(random.Random(4).randbytes(500) + data).tolist()}
    assert min(np.diff(sorted(ends))[:-1]) > chunks.REACH


def test_word_scores_and_language_model(spark, docs, none):
    training = docs.where("doc_id % 5 > 0")
    low = str.maketrans({i: i + 32 for i in range(65, 91)})
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(low)) + [""]
    seen = collections.Counter(w for r in training.collect() for w in split(r["text"]))
    whole, found = sum(seen.values()) + 0.1 * (len(seen) + 1), by_id(word_counts.add_unigram_score(docs, training))
    for i, r in by_id(docs).items():
        words = split(r["text"])
        assert found[i]["n_tokens"] == len(words) and found[i]["n_known"] == sum(seen[w] > 0 for w in words)
        assert found[i]["base_score"] == pytest.approx(sum(np.log10((seen[w] + 0.1) / whole) for w in words))
    model = language_model.train(training)
    scores = by_id(language_model.add_score(docs, model))
    assert all(r["score"] < 0 for r in scores.values()) and scores[65]["score"] == pytest.approx(scores[66]["score"])
    assert language_model.add_score(none, language_model.train(none)).count() == 0
    chance = context_chances([r["text"] for r in training.collect()], 5)
    for i, r in by_id(docs).items():
        assert scores[i]["score"] == pytest.approx(sum(np.log10(chance(c)[b]) for c, b in positions(r["text"])))
    for context in (b"", b"e", b"\n\n\n\n\n", b"gniht", b"again"):
        every = spark.createDataFrame([(int.from_bytes(context[::-1], "little") * 256 + b,) for b in range(256)], "gram long")
        assert sum(10 ** r["score"] for r in language_model.score_grams(every, model).collect()) == pytest.approx(1)


def test_scores_of_rows_that_share_an_id_have_none_or_are_very_long(spark, monkeypatch):
    plain = ["some words", "some words and others " * 30, "", None, "zebra"]
    rows = [(i if i < 9 else None, t) for i, t in enumerate(plain * 2)] + [(3, "words"), (3, "words"), (3, "others"), (None, "words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    model = language_model.train(docs)
    alone = {t: language_model.add_score(spark.createDataFrame([(1, t)], docs.schema), model).first()["score"] for _, t in set(rows)}
    monkeypatch.setattr(language_model, "BLOCK", 7)  # pieces shorter than words
    found = language_model.add_score(docs, model).collect()
    assert len(found) == len(rows) and all(r["score"] == pytest.approx(alone[r["text"]]) for r in found)
    base = word_counts.add_unigram_score(docs, docs).collect()
    assert len(base) == len(set(rows)) and sorted(r["n_tokens"] for r in base if r["doc_id"] is None) == [2, 2]


def positions(text: str | None) -> list[tuple[bytes, int]]:
    """Each byte of the normalised text after the five before it, end marks before the first."""
    data = b"\n" * 5 + language_model.normalised([text]).tobytes()
    return [(data[i - 5:i], data[i]) for i in range(5, len(data))]


def context_chances(known: list[str | None], least: int):
    """The chances of all bytes after a context, from plain counts."""
    seen = collections.defaultdict(collections.Counter)
    for c, b in (p for t in known for p in positions(t)):
        for depth in range(6):
            seen[c[5 - depth:]][b] += 1

    @functools.cache
    def chance(context: bytes) -> np.ndarray:
        shorter = chance(context[1:]) if context else np.full(256, 1 / 256)
        here = seen.get(context, {})
        total = sum(here.values())
        if total < least:
            return shorter
        left = np.array([0 if b in here else shorter[b] for b in range(256)])
        own = np.array([(2 * here[b] - 1) / (2 * total) if b in here else 0 for b in range(256)])
        return own + left * len(here) / (2 * total) / left.sum()

    return chance


def test_rare_contexts_count_however_large_the_corpus(spark):
    """Made-up texts: a word seen 20 times among 5 million other bytes is still known."""
    rows = [(i, "aaaa bbbb " * 25_000 if i < 20 else "qzxjkv") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert by_id(language_model.add_score(docs, language_model.train(docs)))[30]["score"] > -8


def test_languages_on_held_out_texts_and_mixtures(spark, none):
    """Two made-up languages with letters of their own."""
    rng = random.Random(2)

    def prose(letters: str) -> str:
        return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(80))

    rows = [(i, prose("abcdefgh" if i % 2 else "efghijkl"), "xx" if i % 2 else "yy") for i in range(60)]
    known = languages.train(spark.createDataFrame(rows[:40], "doc_id long, text string, lang string"))
    new = [(100, prose("abcdefgh") + " " + prose("efghijkl"), None), (101, None, None), (102, "12 !", None)]
    found = by_id(languages.add_languages(spark.createDataFrame(rows[40:] + new, "doc_id long, text string, lang string"), known))
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows[40:])
    assert set(found[100]["languages"]) == {"xx", "yy"} and found[101]["lang_pred"] == found[102]["lang_pred"] == "und"
    assert by_id(languages.add_languages(frame(spark, ["word"]), languages.train(none)))[0]["lang_pred"] == "und"
