"""Arithmetic on feature columns. NULL in, NULL out."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double; NULL when ``den`` is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def complement(c: Column | str) -> Column:
    """``1 - x``: turns expensiveness into cheapness."""
    return F.lit(1.0) - _col(c)


def weighted_score(weights: dict[str, float]) -> Column:
    """Weighted sum added left to right in the order given; NULL if any term is."""
    total = None
    for name, weight in weights.items():
        term = F.col(name) if weight == 1 else F.lit(float(weight)) * F.col(name)
        total = term if total is None else total + term
    return total if total is not None else F.lit(0.0)


def multiply(a: Column | str, b: Column | str) -> Column:
    """Product of two columns (int times long is long); NULL if either is."""
    return _col(a) * _col(b)
