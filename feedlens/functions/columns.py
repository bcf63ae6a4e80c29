"""Scalar column expressions: calendar arithmetic, buckets, rounding, ratios and hashes.

Every function returns a ``Column`` built from Spark's built-in functions, so expressions stay
inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_date(ts: ColumnLike) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(as_col(ts))


def week_start(d: ColumnLike) -> Column:
    """Monday of the week containing a date or timestamp."""
    return F.trunc(F.to_date(as_col(d)), "week")


def month_start(d: ColumnLike) -> Column:
    """First day of the calendar month containing a date or timestamp."""
    return F.trunc(F.to_date(as_col(d)), "month")


def time_bucket(ts: ColumnLike, minutes: int = 15) -> Column:
    """Start of the tumbling bucket of ``minutes`` that contains ``ts`` (buckets start on whole
    multiples of the width counted from midnight)."""
    return F.window(as_col(ts), f"{minutes} minutes").start


def hour_minute(ts: ColumnLike) -> Column:
    """'HH:mm' of a timestamp."""
    return F.date_format(as_col(ts), "HH:mm")


def round_even(x: ColumnLike, digits: int) -> Column:
    """Round half to even at ``digits`` decimal places (banker's rounding of ``x * 10^digits``).

    Spark's ``round`` rounds half up and ``bround`` works on the decimal expansion; scaling and
    ``rint`` gives the same result as rounding the binary double, as NumPy does.
    """
    scale = float(10 ** digits)
    return F.rint(as_col(x) * F.lit(scale)) / F.lit(scale)


def ratio(num: ColumnLike, den: ColumnLike) -> Column:
    """``num / den`` as a double, null when ``den`` is 0 or null."""
    return F.try_divide(as_col(num).cast("double"), as_col(den).cast("double"))


def action_is(value: str, column: ColumnLike = "action") -> Column:
    """Exact, case- and space-sensitive test of an action value."""
    return as_col(column) == F.lit(value)


def text_hash_u32(text: ColumnLike) -> Column:
    """First 8 hexadecimal digits of the MD5 of ``text`` read as an unsigned 32-bit integer.

    The hash is portable: any engine with MD5 gives the same value (the text '7:42' gives
    2903997543), so hash-based buckets and samples can be reproduced elsewhere.
    """
    return F.conv(F.substring(F.md5(as_col(text).cast("string")), 1, 8), 16, 10).cast("long")


def hash_mod(key: ColumnLike, n: int) -> Column:
    """Stable bucket ``0 .. n-1`` of a key: the portable hash of its decimal text modulo ``n``."""
    return (text_hash_u32(as_col(key).cast("string")) % F.lit(n)).cast("int")


def _poisson1_cdf(limit: float = 1.0 - 2.0 ** -33) -> list[float]:
    """Cumulative probabilities P(X <= k) of Poisson(1) for k = 0, 1, ... until they exceed
    every uniform value a 32-bit hash can give."""
    cdf, term, k, total = [], math.exp(-1.0), 0, 0.0
    while total <= limit:
        total += term
        cdf.append(total)
        k += 1
        term /= k
    return cdf


POISSON1_CDF = _poisson1_cdf()


def poisson1_draw(u32: ColumnLike) -> Column:
    """Poisson(1) draw by inverse CDF from an unsigned 32-bit hash.

    With ``q = u32 / 2^32`` the draw is the smallest ``k`` whose cumulative probability exceeds
    ``q``, i.e. the number of cumulative probabilities that are ``<= q``.
    """
    q = as_col(u32).cast("double") / F.lit(float(2 ** 32))
    return sum((q >= F.lit(c)).cast("int") for c in POISSON1_CDF)
