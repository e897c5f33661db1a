"""Normalisation of street address text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Street-type abbreviations and the word each stands for.
STREET_TYPE_WORDS = {
    "st": "street", "str": "street", "rd": "road", "ave": "avenue", "av": "avenue",
    "blvd": "boulevard", "ln": "lane", "dr": "drive", "ct": "court", "pl": "place",
    "sq": "square", "ter": "terrace", "hwy": "highway", "pkwy": "parkway", "cir": "circle",
    "way": "way",
}
# Postal codes of the US states and the District of Columbia.
STATE_CODES = (
    "al ak az ar ca co ct dc de fl ga hi id il in ia ks ky la me md ma mi mn ms mo mt ne nv nh nj nm ny "
    "nc nd oh ok or pa ri sc sd tn tx ut vt va wa wv wi wy").split()


def canonical_street(c: Column | str) -> Column:
    """A comparison key for street text: 'Alder St, Northhaven, MA 02100' -> 'alder street northhaven'.

    Lower-cases, turns punctuation into spaces, drops a trailing ZIP code and
    then a trailing state code (when at least three words remain before it),
    and spells out street-type abbreviations. Letters of every script are kept.
    ``ct`` always means court, as it can't be told from Connecticut. NULL stays NULL.
    """
    t = F.col(c) if isinstance(c, str) else c
    words = F.filter(F.split(F.regexp_replace(F.lower(t), r"[^\p{L}\p{M}\p{N}]+", " "), " "),
                     lambda w: w != F.lit(""))
    no_zip = F.when(F.coalesce(F.try_element_at(words, F.lit(-1)).rlike("^[0-9]{5}$"), F.lit(False)),
                    F.slice(words, 1, F.size(words) - 1)).otherwise(words)
    no_state = F.when((F.size(no_zip) >= 4)
                      & F.try_element_at(no_zip, F.lit(-1)).isin([s for s in STATE_CODES if s not in STREET_TYPE_WORDS]),
                      F.slice(no_zip, 1, F.size(no_zip) - 1)).otherwise(no_zip)
    mapping = F.create_map(*[x for k, v in STREET_TYPE_WORDS.items() for x in (F.lit(k), F.lit(v))])
    spelled = F.transform(no_state, lambda w: F.coalesce(F.try_element_at(mapping, w), w))
    return F.when(t.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(spelled, " "))
