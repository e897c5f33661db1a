"""Misspelt street names and their likely correction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Shorter words differ by a letter too often: "oak" and "oat" are two streets.
LEAST_LETTERS = 5


def plain_street(street: str) -> Column:
    """A street in lower case, without commas and with single spaces between its words."""
    return F.trim(F.regexp_replace(F.lower(F.replace(street, F.lit(","), F.lit(""))), " +", " "))


def _without(word: Column, i: Column) -> Column:
    """``word`` without its ``i``-th letter."""
    return F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word)))


def one_slip(a: Column, b: Column) -> Column:
    """Whether two words become equal by one inserted, deleted, replaced or swapped letter."""
    def swapped(i: Column) -> Column:
        return F.concat(F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)),
                        F.substring(a, i + 2, F.length(a))) == b

    swap = (F.length(a) == F.length(b)) & (F.length(a) > 1) & F.exists(F.sequence(F.lit(1), F.greatest(
        F.length(a) - 1, F.lit(1))), swapped)
    return (F.levenshtein(a, b) == 1) | swap


def misspelt_streets(listings: DataFrame) -> DataFrame:
    """``(street, listings, correction)``: streets that are one slip from a street with more listings.

    Exactly one word may differ, and both its forms must be letters, the longer of at least
    LEAST_LETTERS. The correction is the most frequent such street, the first by code point
    on a tie. Words one slip apart share a form with at most one letter left out, so streets
    are joined on that form and their other words and never compared all with all.
    """
    streets = listings.where("street IS NOT NULL").groupBy(plain_street("street").alias("street")).agg(
        F.count(F.lit(1)).alias("listings"))
    words = F.split("street", " ")
    letters = F.sequence(F.lit(1), F.length("word"))
    forms = (streets.select("*", F.posexplode(words).alias("at", "word"))
             .where(F.col("word").rlike(r"^\p{L}+$") & (F.length("word") >= LEAST_LETTERS - 1))
             .withColumn("others", F.concat(F.slice(words, F.lit(1), F.col("at")), F.slice(words, F.col("at") + 2, F.size(words))))
             .withColumn("form", F.explode(F.array_distinct(F.concat(
                 F.array("word"), F.transform(letters, lambda i: _without(F.col("word"), i)))))))
    better = forms.select("at", "others", "form", *[F.col(c).alias(f"other_{c}") for c in ("street", "listings", "word")])
    pairs = forms.join(better, ["at", "others", "form"]).where(
        (F.col("other_listings") > F.col("listings"))
        & (F.greatest(F.length("word"), F.length("other_word")) >= LEAST_LETTERS) & one_slip(F.col("word"), F.col("other_word")))
    best = F.min(F.struct(-F.col("other_listings"), F.col("other_street").alias("street")))
    return pairs.groupBy("street", "listings").agg(best.alias("best")).select(
        "street", "listings", F.col("best.street").alias("correction"))
