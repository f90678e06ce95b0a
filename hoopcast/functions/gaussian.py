"""Gaussian predictive distributions as native Spark expressions.

Spark has no ``erf``; the upper normal tail uses Hart's (1968) double
precision approximation in the form published by West (2005), accurate to
about 1e-15 in absolute terms.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hart's rational approximation of the normal tail, numerator and denominator
# coefficients, highest power first (West 2005, Figure 2).
HART_P = [0.0352624965998911, 0.700383064443688, 6.37396220353165,
          33.912866078383, 112.079291497871, 221.213596169931, 220.206867912376]
HART_Q = [0.0883883476483184, 1.75566716318264, 16.064177579207,
          86.7807322029461, 296.564248779674, 637.333633378831,
          793.826512519948, 440.413735824752]
# Below this |z| the rational form is used, up to the second bound a
# continued fraction, and beyond it the tail is zero in double precision.
HART_RATIONAL_LIMIT = 7.07106781186547
HART_TAIL_LIMIT = 37.0
SQRT_2PI = 2.506628274631

# The average predictive spread that scales confidence scores, in points.
AVERAGE_SIGMA = 6.7
# Scoring-time bounds of the spread, and the clip of the log-variance head.
SIGMA_MIN, SIGMA_MAX = 1.0, 25.0
LOG_VAR_MIN, LOG_VAR_MAX = 0.0, 6.44


def _horner(coeffs: list[float], x: Column) -> Column:
    acc = F.lit(coeffs[0])
    for c in coeffs[1:]:
        acc = acc * x + F.lit(c)
    return acc


def normal_upper_tail(z: Column, a: Column | None = None,
                      gauss: Column | None = None) -> Column:
    """P(Z > z) for a standard normal Z; NULL in gives NULL out.

    ``a`` (|z|) and ``gauss`` (exp(-z^2 / 2)) may be passed as columns that
    already hold them, so wide tables evaluate them once per row.
    """
    a = F.abs(z) if a is None else a
    gauss = F.exp(-a * a / F.lit(2.0)) if gauss is None else gauss
    rational = gauss * _horner(HART_P, a) / _horner(HART_Q, a)
    fraction = gauss / (a + F.lit(1.0) / (a + F.lit(2.0) / (a + F.lit(3.0) / (
        a + F.lit(4.0) / (a + F.lit(0.65)))))) / F.lit(SQRT_2PI)
    lower = (F.when(a < F.lit(HART_RATIONAL_LIMIT), rational)
             .when(a <= F.lit(HART_TAIL_LIMIT), fraction)
             .otherwise(F.lit(0.0)))
    return F.when(z.isNull(), F.lit(None).cast("double")).when(
        z > 0, lower).otherwise(F.lit(1.0) - lower)


def threshold_z(mu: Column, sigma: Column, k: float) -> Column:
    """The standardized distance of the half-point-corrected threshold."""
    floored = F.when(sigma.isNotNull(), F.greatest(sigma, F.lit(1e-6)))
    return (F.lit(float(k) - 0.5) - mu) / floored


def with_threshold_probability(df, mu: str, sigma: str, k: float, name: str):
    """Add ``name`` = P(points >= k), computing z, |z| and the Gaussian factor
    once each in their own projections."""
    z, a, g = f"_{name}_z", f"_{name}_a", f"_{name}_g"
    df = df.withColumn(z, threshold_z(F.col(mu), F.col(sigma), k))
    df = df.withColumn(a, F.abs(F.col(z)))
    df = df.withColumn(g, F.exp(-F.col(a) * F.col(a) / F.lit(2.0)))
    df = df.withColumn(name, normal_upper_tail(F.col(z), F.col(a), F.col(g)))
    return df.drop(z, a, g)


def threshold_probability(mu: Column, sigma: Column, k: float) -> Column:
    """P(points >= k) with a continuity correction of one half point.

    The spread is floored at 1e-6; a NULL mean or spread gives NULL.
    """
    floored = F.when(sigma.isNotNull(), F.greatest(sigma, F.lit(1e-6)))
    z = (F.lit(float(k) - 0.5) - mu) / floored
    return normal_upper_tail(z)


def sigma_from_log_var(log_var: Column, clamp: bool = True) -> Column:
    """Spread from a log-variance; clamped to [1, 25] at scoring time.

    NULL and NaN stay NULL (``least``/``greatest`` would otherwise turn them
    into a bound).
    """
    sigma = F.sqrt(F.exp(log_var))
    if clamp:
        sigma = F.least(F.greatest(sigma, F.lit(SIGMA_MIN)), F.lit(SIGMA_MAX))
    return F.when(log_var.isNotNull() & ~F.isnan(log_var), sigma)


def clamp_sigma(sigma: Column) -> Column:
    """Clamp a spread to the scoring bounds, keeping NULL and NaN as NULL."""
    return F.when(sigma.isNotNull() & ~F.isnan(sigma),
                  F.least(F.greatest(sigma, F.lit(SIGMA_MIN)), F.lit(SIGMA_MAX)))


def gaussian_nll(y: Column, mu: Column, log_var: Column) -> Column:
    """0.5 (log_var + (y - mu)^2 / (exp(log_var) + 1e-6)), without 0.5 ln 2 pi."""
    return F.lit(0.5) * (log_var + (y - mu) * (y - mu) / (F.exp(log_var) + F.lit(1e-6)))


def confidence_score(p: Column, sigma: Column, average_sigma: float = AVERAGE_SIGMA) -> Column:
    """100 p (average sigma / sigma): a volatility-adjusted edge, 0 to 670."""
    return F.lit(100.0) * p * (F.lit(average_sigma) / sigma)


def normal_upper_tail_value(z: float) -> float:
    """Plain-Python upper tail, for small checks on the driver."""
    return 0.5 * math.erfc(z / math.sqrt(2.0))
