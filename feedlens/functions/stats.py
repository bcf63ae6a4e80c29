"""Distribution tails as column expressions.

Spark SQL has no distribution functions, but the JVM ships Apache Commons Math. Its regularized
incomplete beta and complementary error function keep relative accuracy far into the tails
(p-values near 1e-50 occur in practice), where ``1 - cdf`` would round to 0. ``reflect`` returns
text and is treated as non-deterministic, so these are applied in a projection after any
aggregation and cast back to double.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.functions.columns import ColumnLike, as_col

_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"


def regularized_beta(x: ColumnLike, a: ColumnLike, b: ColumnLike) -> Column:
    """I_x(a, b); null when any argument is null."""
    x, a, b = as_col(x).cast("double"), as_col(a).cast("double"), as_col(b).cast("double")
    value = F.try_reflect(F.lit(_BETA), F.lit("regularizedBeta"), x, a, b).cast("double")
    return F.when(x.isNotNull() & a.isNotNull() & b.isNotNull(), value)


def erfc(x: ColumnLike) -> Column:
    x = as_col(x).cast("double")
    return F.when(x.isNotNull(), F.try_reflect(F.lit(_ERF), F.lit("erfc"), x).cast("double"))


def student_t_two_sided_p(t: ColumnLike, df: ColumnLike) -> Column:
    """Two-sided tail of Student's t: ``I_x(df/2, 1/2)`` at ``x = df / (df + t^2)``."""
    t, df = as_col(t).cast("double"), as_col(df).cast("double")
    x = df / (df + t * t)
    return regularized_beta(x, df / F.lit(2.0), F.lit(0.5))


def normal_two_sided_p(z: ColumnLike) -> Column:
    """``min(1, erfc(z / sqrt 2))``: the two-sided normal tail at a non-negative z."""
    return F.least(F.lit(1.0), erfc(as_col(z) / F.lit(math.sqrt(2.0))))
