"""Numeric predicates and casts that treat NULL and NaN explicitly."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_number(c) -> Column:
    """True when the value is neither NULL nor NaN."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c)


def to_whole_number(c) -> Column:
    """Truncate a double toward zero to a BIGINT; NULL for NULL, NaN or out of range."""
    c = F.col(c) if isinstance(c, str) else c
    # 2^63 itself is out of range, but the cast would clamp it to the largest BIGINT.
    return F.when(c < F.lit(2.0 ** 63), c.try_cast("bigint"))


def same_value(a, b, rel_tol: float = 0.0) -> Column:
    """NULL-safe, NaN-aware equality of two doubles.

    Two values are the same when both are NULL, both are NaN, or both are numbers
    whose difference is at most ``rel_tol`` times the larger magnitude.
    """
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    both_null = a.isNull() & b.isNull()
    both_nan = F.isnan(a) & F.isnan(b)
    both_num = is_number(a) & is_number(b)
    if rel_tol:
        close = F.abs(a - b) <= F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(b))
    else:
        close = a == b
    return F.coalesce(both_null | both_nan | (both_num & close), F.lit(False))
