"""Column-level helpers. Every function maps Columns to a Column and stays in
Spark's built-in expressions, so whole-stage code generation covers it."""

from lodgelens.functions.parsing import (
    RESPONSE_TIME_RANKS, encode_ordinal, lenient_int, parse_flag, parse_money,
    parse_percent, strip_commas,
)
from lodgelens.functions.arithmetic import complement, multiply, ratio, weighted_score
from lodgelens.functions.address import canonical_street

__all__ = [
    "RESPONSE_TIME_RANKS", "encode_ordinal", "lenient_int", "parse_flag", "parse_money",
    "parse_percent", "strip_commas", "complement", "multiply", "ratio", "weighted_score",
    "canonical_street",
]
