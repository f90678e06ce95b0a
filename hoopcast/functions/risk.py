"""Risk classes shown next to a confidence score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hoopcast.functions.gaussian import AVERAGE_SIGMA


def risk_label(p20: Column, sigma: Column, p_min: float = 0.5,
               sigma_max: float = AVERAGE_SIGMA) -> Column:
    """``avoid`` below ``p_min``; else ``lock`` up to ``sigma_max``, else ``warning``."""
    return (F.when(p20.isNull() | sigma.isNull(), F.lit(None).cast("string"))
            .when(p20 < F.lit(p_min), F.lit("avoid"))
            .when(sigma <= F.lit(sigma_max), F.lit("lock"))
            .otherwise(F.lit("warning")))
