"""Lexicon-based review sentiment, computed with Spark's array expressions.

Rule, for a text and a word list of ``(word, kind, weight)`` rows where kind is
``polarity`` (weight in hundredths, -100..100), ``intensifier`` (multiplier in
tenths, 13 = x1.3) or ``negator``:

1. NULL text gives NULL. Tokens are the maximal runs of ASCII ``a-z`` and
   apostrophe in the lower-cased text; every other character separates tokens.
2. Each polarity token adds ``weight * m * s``. ``m`` is the previous token's
   weight if that token is an intensifier, else 10. ``s`` is -5 if the token
   before it (skipping one intensifier) is a negator or ends in ``n't``, else 10.
3. Polarity is ``sum / (polarity tokens * 10000)`` clamped to [-1, 1], or 0
   when the text has no polarity token.

Integer contributions keep the "exactly zero" test independent of the order of
summation. Scoring a row needs no shuffle: with a word list of checked, small
size the list becomes a literal map inside the expression. Of a larger list the
map holds the words that the texts use most, and the others are joined.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN_PATTERN = "[a-z']+"
# Everything that is not part of a token.
SEPARATOR_PATTERN = "[^a-z']+"
# Word lists up to this many entries are inlined as a literal map.
MAP_LOOKUP_LIMIT = 2000
# Parts into which the rows with one text are dealt when a larger list is joined.
SHARES = 16


def tokens(text: Column | str) -> Column:
    """Lower-cased ASCII word tokens of a text (apostrophes kept inside tokens)."""
    t = F.col(text) if isinstance(text, str) else text
    # Splitting on separator runs is cheaper than extracting token matches; the
    # empty pieces before a leading or after a trailing separator are dropped.
    return F.filter(F.split(F.lower(t), SEPARATOR_PATTERN), lambda x: x != F.lit(""))


def _relevant(entry: Column, token: Column, i: Column) -> Column:
    """``struct(e, nt, i)`` for a token that is a word-list entry or ends in n't, else NULL."""
    nt = F.coalesce(token.endswith("n't"), F.lit(False))
    return F.when(entry.isNotNull() | nt, F.struct(entry.alias("e"), nt.alias("nt"), i.alias("i")))


def _polarity(relevant: Column) -> Column:
    """Polarity from the tokens that matter, each ``struct(e, nt, i)`` with its position ``i``.

    Tokens outside the word list that do not end in n't can only matter by
    their position, so they are left out and adjacency is checked on the
    positions. One left-to-right fold visits each remaining token once; its
    state holds the running sum and hit count and what look-behind needs
    about the last two kept tokens. Each array appears once in the
    expression, so wherever Catalyst moves it (a pushed-down filter, say) it
    is never re-evaluated per token.
    """
    long0 = F.lit(0).cast("long")
    none_int = F.lit(None).cast("int")
    start = F.struct(long0.alias("total"), F.lit(0).alias("hits"),
                     none_int.alias("i1"), F.lit(None).cast("string").alias("k1"),
                     none_int.alias("w1"), F.lit(False).alias("n1"),
                     none_int.alias("i2"), F.lit(False).alias("n2"))

    def step(acc: Column, x: Column) -> Column:
        i, kind, weight = x["i"], x["e"]["kind"], x["e"]["weight"]
        polar = F.coalesce(kind == F.lit("polarity"), F.lit(False))
        boosted = F.coalesce((acc["i1"] == i - 1) & (acc["k1"] == F.lit("intensifier")), F.lit(False))
        m = F.when(boosted, acc["w1"]).otherwise(F.lit(10))
        # The token checked for negation: two back past an intensifier, else the previous one.
        negated = F.when(boosted, F.coalesce(acc["i2"] == i - 2, F.lit(False)) & acc["n2"]) \
                   .otherwise(F.coalesce(acc["i1"] == i - 1, F.lit(False)) & acc["n1"])
        s = F.when(negated, F.lit(-5)).otherwise(F.lit(10))
        add = F.coalesce(weight.cast("long") * m * s, long0)
        is_negation = F.coalesce(kind == F.lit("negator"), F.lit(False)) | x["nt"]
        return F.struct(
            (acc["total"] + F.when(polar, add).otherwise(long0)).alias("total"),
            (acc["hits"] + F.when(polar, F.lit(1)).otherwise(F.lit(0))).alias("hits"),
            i.alias("i1"), kind.alias("k1"), weight.alias("w1"), is_negation.alias("n1"),
            acc["i1"].alias("i2"), acc["n1"].alias("n2"))

    def finish(acc: Column) -> Column:
        ratio = acc["total"] / (acc["hits"] * F.lit(10000))
        return F.when(acc["hits"] == 0, F.lit(0.0)) \
                .otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio)))

    return F.aggregate(F.filter(relevant, lambda x: x.isNotNull()), start, step, finish)


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def lexicon_map(rows: list) -> Column:
    """Word-list rows ``(word, kind, weight)`` as a literal ``map<word, struct<kind, weight>>``.

    Built as one SQL expression. Only for word lists already checked to hold
    at most MAP_LOOKUP_LIMIT rows.
    """
    entries = []
    seen = set()
    for word, kind, weight in rows:
        if word in seen:
            continue
        seen.add(word)
        w = "CAST(NULL AS INT)" if weight is None else f"CAST({int(weight)} AS INT)"
        k = "CAST(NULL AS STRING)" if kind is None else _sql_string(kind)
        entries.append(f"{_sql_string(word)}, named_struct('kind', {k}, 'weight', {w})")
    if not entries:
        return F.expr("map()").cast("map<string,struct<kind:string,weight:int>>")
    return F.expr("map(" + ", ".join(entries) + ")")


def sentiment_polarity(df: DataFrame, text: str, lexicon: DataFrame,
                       out: str = "polarity", map_limit: int = MAP_LOOKUP_LIMIT) -> DataFrame:
    """Add ``out``, the polarity of column ``text`` under the rule above."""
    rows = lexicon.select("word", "kind", "weight").where(F.col("word").isNotNull()) \
                  .limit(map_limit + 1).collect()
    if len(rows) <= map_limit:
        lex = lexicon_map([tuple(r) for r in rows])
        relevant = F.transform(tokens(text), lambda t, i: _relevant(F.try_element_at(lex, t), t, i))
        return df.withColumn(out, _polarity(relevant))
    return _polarity_by_join(df, text, lexicon, out, map_limit)


def _polarity_by_join(df: DataFrame, text: str, lexicon: DataFrame, out: str, map_limit: int) -> DataFrame:
    """Polarity for a word list too large to inline.

    The ``map_limit`` listed words that distinct texts use most are inlined all the same.
    Other listed words are found by a join with the positions of the tokens, and come back
    to each text as a map from position to entry. Rows meet that map by their text and by
    one of SHARES numbers, so rows with one popular text, or none, don't meet in one task.
    """
    texts = df.select(F.col(text).alias("_text")).where("_text IS NOT NULL").distinct()
    entries = (lexicon.where("word IS NOT NULL").dropDuplicates(["word"])
               .select(F.col("word").alias("_word"), "kind", F.col("weight").cast("int").alias("weight")))
    used = texts.select(F.explode(tokens("_text")).alias("_word")).groupBy("_word").agg(F.count(F.lit(1)).alias("_n"))
    frequent = [tuple(r)[:3] for r in entries.join(used, "_word").orderBy(F.desc("_n"), "_word").limit(map_limit).collect()]
    lex = lexicon_map(frequent)
    others = entries.where(F.try_element_at(lex, F.col("_word")).isNull()).select("_word", F.struct("kind", "weight").alias("_entry"))
    found = (texts.select("_text", F.posexplode(tokens("_text")).alias("_pos", "_word")).join(others, "_word")
             .groupBy("_text").agg(F.map_from_entries(F.collect_list(F.struct("_pos", "_entry"))).alias("_hits"))
             .withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1)))))
    share = F.pmod(F.xxhash64(*df.columns), F.lit(SHARES)).cast("int")
    joined = df.join(found, (F.col(text) == F.col("_text")) & (share == F.col("_share")), "left")
    relevant = F.transform(tokens(text), lambda t, i: _relevant(
        F.coalesce(F.try_element_at(lex, t), F.try_element_at(F.col("_hits"), i)), t, i))
    return joined.withColumn(out, _polarity(relevant)).drop("_text", "_hits", "_share")


def sentiment_label(polarity: Column | str) -> Column:
    """'positive' above 0, 'neutral' at exactly 0, 'negative' below; NULL stays NULL."""
    p = F.col(polarity) if isinstance(polarity, str) else polarity
    return (F.when(p > 0, F.lit("positive"))
             .when(p == 0, F.lit("neutral"))
             .when(p < 0, F.lit("negative")))


def apply_text_scorer(df: DataFrame, text: str, fn: Callable[[str], float | None],
                      out: str = "score", return_type: str = "double") -> DataFrame:
    """Run a caller's Python scorer over a text column, NULL texts skipped.

    The function runs in Arrow batches through a pandas UDF, so a pretrained
    analyser (for example a TextBlob-style ``lambda t: TextBlob(t).sentiment.polarity``)
    can be plugged in where the word list is not wanted.
    """
    @F.pandas_udf(return_type)
    def score(s: pd.Series) -> pd.Series:
        return s.map(lambda t: None if t is None else fn(t))

    return df.withColumn(out, score(F.col(text)))


def python_lexicon_scorer(entries: dict[str, tuple[str, int | None]]) -> Callable[[str], float]:
    """The word-list rule as a plain Python function, for use with ``apply_text_scorer``.

    ``entries`` maps word -> (kind, weight). It gives the same polarities as
    :func:`sentiment_polarity` and stands in for an external analyser.
    """
    import re

    pattern = re.compile(TOKEN_PATTERN)

    def score(text: str) -> float:
        toks = pattern.findall(text.lower())
        info = [entries.get(t) for t in toks]
        total, hits = 0, 0
        for i, entry in enumerate(info):
            if entry is None or entry[0] != "polarity":
                continue
            hits += 1
            before = info[i - 1] if i >= 1 else None
            boosted = before is not None and before[0] == "intensifier"
            m = before[1] if boosted else 10
            j = i - 2 if boosted else i - 1
            negated = j >= 0 and ((info[j] is not None and info[j][0] == "negator")
                                  or toks[j].endswith("n't"))
            if entry[1] is not None and m is not None:
                total += entry[1] * m * (-5 if negated else 10)
        if hits == 0:
            return 0.0
        return max(-1.0, min(1.0, total / (hits * 10000)))

    return score
