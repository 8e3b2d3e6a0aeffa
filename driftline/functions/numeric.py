"""Exact half-up rounding of ratios and means.

Rounding n/d as a double can land on the wrong side of a tie; integer
arithmetic cannot.  Both helpers give the value rounded half up to 4 places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_half_up(numerator: Column, denominator: Column, places: int = 4) -> Column:
    """numerator / denominator rounded half up; NULL when the denominator is 0 or NULL."""
    scale = 10**places
    n = numerator.cast("bigint")
    d = denominator.cast("bigint")
    q = F.lit(2 * scale) * n + d
    return F.when(d > 0, F.floor(q / (F.lit(2) * d)) / F.lit(float(scale)))


def mean_half_up(values: Column, places: int = 4) -> Column:
    """Aggregate: mean of ``values`` (NULL counts as 0) rounded half up.

    Values are summed in millionths, which is exact for the classifier's confidences.
    """
    scale = 10**places
    micros = F.round(F.coalesce(values, F.lit(0.0)) * F.lit(1_000_000)).cast("bigint")
    total = F.sum(micros)
    n = F.count(F.lit(1))
    # mean in 10^-places units is total / (n * 10^(6-places)); half up = floor((2*total + k*n) / (2*k*n))
    k = 10 ** (6 - places)
    return F.floor((F.lit(2) * total + F.lit(k) * n) / (F.lit(2 * k) * n)) / F.lit(float(scale))
