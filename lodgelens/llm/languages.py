"""Languages of a text, as a mixture.

Each language is known by how often it uses each n-gram of bytes. Expectation
maximisation finds the shares of the languages that best explain a text; a language
stays in the mixture only if it raises the likelihood by more than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.language_model import before, normalised

#: Hashed n-grams of GRAM bytes fall into BUCKETS.
GRAM, BUCKETS = 4, 1 << 16
ROUNDS = 20
SLICE = 1024
UNKNOWN = "und"


def gram_buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of each byte with the GRAM - 1 bytes before it."""
    out = data.astype(np.uint32)
    for k, earlier in enumerate(before(data, GRAM - 1), 1):
        out |= earlier.astype(np.uint32) << np.uint32(8 * k)
    return (out * np.uint32(0x9E3779B1)) >> np.uint32(32 - 16)


@dataclass
class Languages:
    names: list[str]
    chance: np.ndarray  # of each bucket in each language: BUCKETS x languages

    def mixture(self, buckets: np.ndarray, penalty: float) -> dict[str, float]:
        """The languages of a text and their shares, largest first."""
        found, times = np.unique(buckets, return_counts=True)
        chance, size = self.chance[found], times.sum()

        def fit(chosen: np.ndarray) -> tuple[float, np.ndarray]:
            part, share = chance[:, chosen], np.full(len(chosen), 1 / len(chosen))
            for _ in range(ROUNDS if len(chosen) > 1 else 0):
                share = share * (part.T @ (times / (part @ share))) / size
            return float(times @ np.log(part @ share)), share

        _, share = fit(np.arange(len(self.names)))
        order = np.argsort(-share, kind="stable")
        best, chosen, shares = -np.inf, order[:1], np.ones(1)
        for n in range(1, len(order) + 1):
            likelihood, part = fit(order[:n])
            if likelihood - penalty * n * np.log(size + 1) <= best:
                break
            best, chosen, shares = likelihood - penalty * n * np.log(size + 1), order[:n], part
        ranked = np.argsort(-shares, kind="stable")
        return {self.names[chosen[i]]: float(shares[i]) for i in ranked}


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> Languages:
    """Learn the languages from all texts whose ``lang`` is not NULL.

    The driver gets one count per language and bucket, whatever the size of the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for b in batches:
            for first in range(0, b.num_rows, SLICE):
                part = b.slice(first, SLICE)
                langs = np.array(part.column(0).to_pylist(), object)
                texts = part.column(1).to_pylist()
                for name in set(langs.tolist()):
                    data = normalised([texts[i] for i in np.flatnonzero(langs == name)])
                    n = np.bincount(gram_buckets(data), minlength=BUCKETS)
                    seen[name] = seen[name] + n if name in seen else n
        for name, n in seen.items():
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(used), pa.string()), "bucket": used, "n": n[used]})

    counts = (docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(lang, text)
                  .mapInArrow(count, "lang string, bucket bigint, n bigint")
                  .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    names = sorted(set(counts["lang"].to_pylist()))
    table = np.full((BUCKETS, len(names)), 0.1)
    places = {name: i for i, name in enumerate(names)}
    table[counts["bucket"].to_numpy(), [places[x] for x in counts["lang"].to_pylist()]] += counts["n"].to_numpy()
    return Languages(names, table / table.sum(axis=0))


def add_languages(docs: DataFrame, languages: Languages, text: str = "text", penalty: float = 3.0) -> DataFrame:
    """Add ``lang_pred``, ``score`` (its share, 0 to 1) and ``languages`` (all with their shares).

    A text that is NULL or has no letter is ``und`` with score 0 and no languages, as is
    every text if no language was learned. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(languages)

    @F.arrow_udf("map<string, double>")
    def mixture(texts: pa.Array) -> pa.Array:
        out = []
        for t in texts:
            t = t.as_py()
            known = t and shared.value.names and any(map(str.isalpha, t))
            out.append(list(shared.value.mixture(gram_buckets(normalised([t])), penalty).items()) if known else [])
        return pa.array(out, pa.map_(pa.string(), pa.float64()))

    return docs.withColumn("languages", mixture(F.col(text))).withColumns({
        "lang_pred": F.coalesce(F.get(F.map_keys("languages"), F.lit(0)), F.lit(UNKNOWN)),
        "score": F.coalesce(F.get(F.map_values("languages"), F.lit(0)), F.lit(0.0))})
