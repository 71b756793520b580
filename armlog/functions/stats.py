"""Statistical helpers expressed as Spark columns."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _chi_square_tail(statistic: float, dof: float) -> float:
    """P(X >= statistic) for whole ``dof``: a finite sum, which odd ``dof`` start with a normal tail."""
    if not dof >= 1 or dof != int(dof) or math.isnan(statistic):
        return math.nan
    half = statistic / 2
    if half <= 0:
        return 1.0
    odd = int(dof) % 2
    powers = (k + odd / 2 for k in range(int(dof) // 2))
    terms = (math.exp(a * math.log(half) - half - math.lgamma(a + 1)) for a in powers)
    return min(1.0, sum(terms, math.erfc(math.sqrt(half)) if odd else 0.0))


@F.pandas_udf(T.DoubleType())
def _chi_square_sf_udf(stat: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([_chi_square_tail(x, k) for x, k in zip(stat, dof, strict=True)], dtype="float64")


def chi_square_upper_tail(statistic: Column | str, dof: Column | str) -> Column:
    """P(X >= statistic) for a chi-square variable with ``dof`` degrees of freedom.

    Evaluated once per output row (one per experiment), in an Arrow-batched
    pandas UDF: Spark has no built-in chi-square distribution function.
    """
    s = F.col(statistic) if isinstance(statistic, str) else statistic
    d = F.col(dof) if isinstance(dof, str) else dof
    return _chi_square_sf_udf(s.cast("double"), d.cast("double"))
