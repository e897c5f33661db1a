"""Quality rules whose limits follow each language and source.

Each text is measured with built-in functions only. The limits are not fixed: per
language and source, quantile sketches of every measured ratio give its median and
quartiles, and a text is an outlier if a ratio lies far above what is usual there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.storage import stored

WHITE_SPACE = r"[ \t-\r]"
SYMBOLS = r"[#*$%&|<>]"

#: Ratios that are judged, and the least quartile distance each is taken to have, so that
#: a source whose texts are all alike doesn't reject every small difference.
RATIOS = {"symbols": 0.01, "non_letters": 0.01, "capitals": 0.01, "repeated_lines": 0.05,
          "repeated_words": 0.05}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _covered_by_repeats(words: Column) -> Column:
    """How many words lie in a 3-word window that the array holds twice or more.

    The windows' hashes are sorted with their positions in the low bits, so that equal
    windows become neighbours; neighbours count if their whole hashes agree.
    """
    def count(windows: Column) -> Column:
        bits = F.length(F.bin(F.size(windows)))

        def of(mask: Column) -> Column:
            def position(x: Column) -> Column:
                return x.bitwiseAND(mask).cast("int")

            def beside(items: Column, same: Callable[[Column, Column], Column]) -> Column:
                def kept(x: Column, i: Column) -> Column:
                    before = F.coalesce(same(x, F.get(items, i - 1)), F.lit(False))
                    return before | F.coalesce(same(x, F.get(items, i + 1)), F.lit(False))
                return F.filter(items, kept)

            keyed = F.transform(windows, lambda h, i: h.bitwiseAND(F.bitwise_not(mask)).bitwiseOR(i.cast("long")))
            alike = _let(F.sort_array(keyed),
                         lambda s: beside(s, lambda x, y: x.bitwiseXOR(y).bitwiseAND(F.bitwise_not(mask)) == 0))
            equal = _let(alike, lambda s: beside(
                s, lambda x, y: F.get(windows, position(x)) == F.get(windows, position(y))))
            spans = F.transform(equal, lambda x: F.array(position(x), position(x) + 1, position(x) + 2))
            return F.size(F.array_distinct(F.flatten(spans))).cast("long")

        return _let(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1, of)

    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                          lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return _let(windows, count)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts of each text as one struct column ``measures`` (longs).

    n_words counts runs of non-white-space; word_chars their characters; n_symbols the
    characters ``#*$%&|<>``; n_letters and n_capitals letters; n_lines the lines that hold
    a word and n_dup_lines those equal to an earlier one; n_repeat_words the words in
    3-word windows that the text holds twice or more; hash is that of the text. A NULL
    text counts as empty. A column of this name is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))

    def without(pattern: str) -> Column:
        return F.length(F.regexp_replace(whole, pattern, "")).cast("long")

    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.length(whole) - without(SYMBOLS)).alias("n_symbols"),
            without(r"\P{L}+").alias("n_letters"),
            without(r"\P{Lu}+").alias("n_capitals"),
            _let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"), F.size(
                F.array_distinct(x)).cast("long").alias("distinct"))).alias("lines"),
            _covered_by_repeats(words).alias("n_repeat_words"))

    found = _let(F.array_remove(F.split(whole, f"{WHITE_SPACE}+"), ""), counts)
    return docs.withColumn("measures", found).withColumn("measures", F.struct(
        *(F.col(f"measures.{c}").alias(c) for c in
          ("n_words", "word_chars", "n_symbols", "n_letters", "n_capitals", "n_repeat_words")),
        F.col("measures.lines.n").alias("n_lines"),
        (F.col("measures.lines.n") - F.col("measures.lines.distinct")).alias("n_dup_lines"),
        F.xxhash64(whole).alias("hash")))


def _ratios() -> dict[str, Column]:
    m = {c: F.col(f"measures.{c}").cast("double") for c in
         ("n_words", "word_chars", "n_symbols", "n_letters", "n_capitals", "n_repeat_words", "n_lines", "n_dup_lines")}
    chars = F.greatest(m["word_chars"], F.lit(1.0))
    return {"symbols": m["n_symbols"] / chars,
            "non_letters": 1 - m["n_letters"] / chars,
            "capitals": m["n_capitals"] / F.greatest(m["n_letters"], F.lit(1.0)),
            "repeated_lines": m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1.0)),
            "repeated_words": m["n_repeat_words"] / F.greatest(m["n_words"], F.lit(1.0))}


def base_failed() -> Column:
    """Under 50 words, or over half of the words in repeated 3-word windows."""
    m = F.col("measures")
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def usual_limits(measured: DataFrame, lang: str = "lang", source: str = "source", distance: float = 8.0,
                 least_texts: int = 200, accuracy: int = 1000) -> DataFrame:
    """One row per language and source: ``limits``, the highest usual value of each ratio.

    A limit is the median plus ``distance`` times the distance from the median to the
    upper quartile, rounded to hundredths so that the sketches' small errors don't
    matter. That quartile distance counts up to twice the usual one, so that a source with
    much junk doesn't take the junk for usual: the usual one is the median over the
    sources of the language, or over all groups if the language has one source only.
    Texts that fail the base rules don't count, and copies in a group count once. Groups
    of fewer than ``least_texts`` texts take the limits of their language, whose sketch is
    merged from those of its sources. NULL languages and sources are groups like any other.
    """
    seen = measured.where(~base_failed()).select(F.col(lang).alias("lang"), F.col(source).alias("source"), "measures.hash",
                                                 *(r.alias(n) for n, r in _ratios().items())).distinct()
    sketches = seen.groupBy("lang", "source").agg(
        F.count("*").alias("texts"), *(F.kll_sketch_agg_double(n, accuracy).alias(n) for n in RATIOS))

    def quartiles() -> Column:
        """Of each ratio: the median, and the distance from there to the upper quartile."""
        middle = {n: F.kll_sketch_get_quantile_double(n, F.lit(0.5)) for n in RATIOS}
        return F.struct(*(F.struct(m.alias("median"), (F.kll_sketch_get_quantile_double(n, F.lit(0.75)) - m).alias("spread"))
                          .alias(n) for n, m in middle.items()))

    def usual(groups: Column) -> Column:
        """The median spread of each ratio over the groups of enough texts, or over all if none has."""
        def middle(name: str) -> Column:
            spread = F.col(f"of_source.{name}.spread")
            return F.coalesce(F.percentile_approx(F.when(groups, spread), 0.5), F.percentile_approx(spread, 0.5))
        return F.struct(*(middle(n).alias(n) for n in RATIOS))

    def limits(group: str) -> Column:
        def limit(name: str, least: float) -> Column:
            own, bound = F.col(f"{group}.{name}"), 2 * F.coalesce(F.col(f"in_language.{name}"), F.col(f"in_all.{name}"))
            return F.round(own["median"] + distance * F.greatest(F.least(own["spread"], bound), F.lit(least)), 2)
        return F.struct(*(limit(n, least).alias(n) for n, least in RATIOS.items()))

    enough = F.col("texts") >= least_texts
    by_source = sketches.withColumn("of_source", quartiles())
    by_language = (by_source.groupBy("lang").agg(
        F.count("*").alias("sources"), usual(enough).alias("in_language"),
        *(F.kll_merge_agg_double(n, accuracy).alias(n) for n in RATIOS))
        .select(F.col("lang").alias("whole"), quartiles().alias("of_language"),
                F.when(F.col("sources") > 1, F.col("in_language")).alias("in_language")))
    return (by_source.join(by_language, F.col("lang").eqNullSafe(F.col("whole")))
                     .crossJoin(F.broadcast(by_source.agg(usual(enough).alias("in_all"))))
                     .select("lang", "source", F.when(enough, limits("of_source")).otherwise(limits("of_language"))
                             .alias("limits")))


def judge(measured: DataFrame, limits: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Add ``kept`` (boolean) to measured texts: false if a base rule or a limit is broken.

    Texts of a language and source without limits (all failed the base rules) are not kept.
    A column of this name is replaced.
    """
    known = limits.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), F.col("limits").alias("_limits"))
    within = F.lit(True)
    for name, ratio in _ratios().items():
        within &= ratio <= F.col(f"_limits.{name}")
    joined = measured.join(known, F.col(lang).eqNullSafe(F.col("_lang")) & F.col(source).eqNullSafe(F.col("_source")),
                           "left")
    return (joined.withColumn("kept", ~base_failed() & F.coalesce(within, F.lit(False)))
                  .drop("_lang", "_source", "_limits"))


def keep_good_texts(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass the rules, with their own columns."""
    measured = stored(measure(docs, text), "quality")
    judged = judge(measured, usual_limits(measured, lang, source), lang, source)
    return judged.where("kept").select(*docs.columns)
