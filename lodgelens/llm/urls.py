"""URL filters: rules on host and path, and a classifier of URLs that no rule fits.

The classifier is a logistic regression on hashed character n-grams of host and path,
trained from a small table of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words in names of sites that a text corpus should leave out: gambling, pills, adult content,
#: money schemes, counterfeits, pirated files, ad servers, link sellers, scareware.
UNWANTED_WORDS = """
casino roulette jackpot slots poker bets betting odds sportsbook wager bingo blackjack lottery gambling apuestas wetten
pharmacy pills viagra cialis steroids painkillers prescription slimming tablets
sex sexy porn xxx nude adult escort milf webcam cams dating singles fetish erotik hookup
payday loans cash credit money profit rich winner prize giveaway crypto forex bitcoin debt investment
replica fake outlet discount cheap deals warez crack keygen torrent pirate serial
ads adserver banner popup popunder tracker tracking pixel click affiliate traffic redirect beacon
seo backlinks linkfarm spam followers essay clickbait parked doorway virus infected cleaner codec
"""
#: Words in names of ordinary sites: news, public bodies, schools, health, science, hobbies, travel.
ORDINARY_WORDS = """
gazette courier report herald journal times press magazine editorial review
library museum archive council parliament ministry court police embassy townhall stadt mairie ayuntamiento gobierno
university college school lecture teacher student kindergarten academy institute faculty
hospital doctor nursing clinic dentist surgery patient wellbeing
physics chemistry biology astronomy geology mathematics history philosophy language grammar dictionary encyclopedia
recipe kitchen bakery bread soup garden orchard flower farm harvest cheese cuisine
mountain river valley harbour coast island forest weather climate ocean lighthouse bridge
railway ferry airport station bicycle travel hiking camping guesthouse village
football swimming chess rowing athletics sailing running gymnastics
orchestra choir theatre painting sculpture pottery poetry novel film photography architecture concert
python software database linux engineering electronics robotics compiler
family children animal bird wildlife shelter church charity volunteer community association foundation heritage
furniture carpenter knitting clock bookshop insurance energy water housing consumer translation
"""
#: Words in names of both kinds of sites.
COMMON_WORDS = "online my the best world club shop info net live free city web home center group direct daily new one".split()


def labelled_urls(spark: SparkSession) -> DataFrame:
    """A small table of made-up URLs as (url, blocked double), three for each word above."""
    rows = []
    for words, blocked in ((UNWANTED_WORDS, 1.0), (ORDINARY_WORDS, 0.0)):
        for i, word in enumerate(words.split()):
            common = COMMON_WORDS[i % len(COMMON_WORDS)]
            rows += [(f"https://{host}.example/", blocked) for host in (word, f"{common}-{word}", f"{word}{common}")]
    return spark.createDataFrame(rows, "url string, blocked double")


def add_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` and ``path``; both are empty if the URL is NULL or has no ``://``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z in
    lower case; the path goes on to the next ``?`` or ``#``. Columns of these names are
    replaced.
    """
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    whole = F.coalesce(F.col(url), F.lit(""))
    host = F.translate(F.regexp_extract(whole, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return pages.withColumns({"host": host, "path": F.regexp_extract(whole, parts, 2)})


def longest_rule(rules: Iterable[str]) -> Column:
    """The longest of the rules (host and path, like ``net/``) that fits ``host`` and ``path``.

    A rule fits its host and all subdomains where the path starts with the rule's. Rules
    of equal length are taken in alphabetical order. NULL if none fits.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (-len(r), r), reverse=True):
        host, _, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(f"/{path}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _grams(lengths: Iterable[int]) -> Column:
    """Character n-grams of host and path; ``<`` and ``>`` mark where each begins and ends."""
    def of(name: str, n: int) -> Column:
        marked = F.concat(F.lit("<"), F.col(name), F.lit(">"))
        starts = F.sequence(F.lit(1), F.greatest(F.length(marked) - (n - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(f"{name}:"), marked.substr(i, F.lit(n))))
    return F.flatten(F.array(*(of(name, n) for name in ("host", "path") for n in lengths)))


def train_url_classifier(labelled: DataFrame, features: int = 1 << 16) -> PipelineModel:
    """Fit the classifier on a small table (url, blocked 0 or 1)."""
    grams = add_host_and_path(labelled).withColumn("_grams", _grams((3, 4, 5)))
    return Pipeline(stages=[
        HashingTF(numFeatures=features, binary=True, inputCol="_grams", outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="blocked", regParam=0.001, standardization=False,
                           predictionCol="_prediction", probabilityCol="_probability", rawPredictionCol="_raw"),
    ]).fit(grams)


def judge_urls(pages: DataFrame, allow: Iterable[str], block: Iterable[str], model: PipelineModel,
               url: str = "url", block_above: float = 0.8) -> DataFrame:
    """Add host, path, rule, verdict (``allow`` or ``block``) and block_score (0 to 1).

    The longest rule that fits decides; without one the classifier does, by whether its
    score exceeds ``block_above``. That is more than one half because names made of unknown
    words score near it, and most sites are ordinary. Columns of these names are replaced. NULL and malformed URLs
    have an empty host and path and are judged on those.
    """
    allow, block = set(allow), set(block)
    scored = model.transform(add_host_and_path(pages, url).withColumn("_grams", _grams((3, 4, 5))))
    score = vector_to_array("_probability")[1]
    ruled = scored.withColumns({"rule": longest_rule(allow | block), "block_score": score})
    verdict = (F.when(F.col("rule").isin(*block), "block").when(F.col("rule").isNotNull(), "allow")
                .when(F.col("block_score") > block_above, "block").otherwise("allow"))
    return ruled.withColumn("verdict", verdict).drop("_grams", "_features", "_raw", "_probability", "_prediction")
