"""Corpus jobs: each applies one operator to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.llm import (byte_bpe, chunks, decontamination, language_model, languages, lines, main_text, quality, simhash,
                           suffixes, urls, whitening, word_counts)
from lodgelens.llm.storage import stored

#: Whole sites and sections that are let through or left out whatever their URLs look like.
ALLOWED_SECTIONS = ("org/", "com/fr/")
BLOCKED_SECTIONS = ("example.org/es/", "example.org/en/1", "com/de/")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    coded = byte_bpe.decode_bpe(byte_bpe.encode_bpe(docs).drop("text"))
    return coded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts of every document, and whether it passes the base rules and the limits of its kind."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "lang", "source", "text")
    measured = stored(quality.measure(docs).drop("text"), "quality")
    judged = quality.judge(measured, quality.usual_limits(measured))
    return judged.select("doc_id", *(f"measures.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        quality.base_failed().alias("base_failed"), "kept")


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that over a hundredth of its source's documents repeat."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", "text")
    boilerplate = stored(lines.boilerplate_lines(docs), "boilerplate")
    return lines.drop_lines(docs, boilerplate).select("doc_id", "source", "n_dropped_lines", "text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL lets it into the corpus, and the rule that said so."""
    model = urls.train_url_classifier(urls.labelled_urls(spark))
    judged = urls.judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"),
                             ALLOWED_SECTIONS, BLOCKED_SECTIONS, model)
    return judged.select("page_id", "host", "path", "rule", "verdict", "block_score")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that share a passage with a benchmark item, and where."""
    return decontamination.benchmark_overlaps(_table(spark, data_dir, "documents"),
                                              _table(spark, data_dir, "benchmark"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document, by a byte model and by word counts.

    Both learn from nine tenths of the documents, by a hash of the id; the others are
    marked as held out.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    training = docs.where(~held_out)
    scored = stored(language_model.add_score(docs, language_model.train(training)).select(
        "doc_id", F.xxhash64("text").alias("hash"), "score"), "scores")
    base = word_counts.add_unigram_score(docs, training).withColumnRenamed("doc_id", "id")
    return scored.join(base, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("hash") == F.col("text_hash"))).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document; a quarter of them, by a hash of the id, is held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    known = languages.train(docs.where(~held_out))
    return languages.add_languages(docs.select("doc_id", "text"), known).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def _without_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Sizes and a digest of what is left of every document."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return chunks.cut_spans(docs, spans).select(
        "doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.greatest(F.coalesce(F.size("spans"), F.lit(0)), F.lit(0)).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that stand in an earlier one."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return _without_spans(docs, chunks.repeated_spans(docs))


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 100-byte strings that also start earlier."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return _without_spans(docs, suffixes.repeated_spans(docs))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leading whitened coordinates of every embedding."""
    return whitening.whiten(_table(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    model = main_text.train(main_text.labelled_pages())
    pages = main_text.add_main_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"), model)
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
