"""Shares of a total, rounded exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numeric import ratio_half_up


def share_of_total(
    df: DataFrame,
    value: str,
    within: Sequence[str] = (),
    out: str = "share",
    scale: int = 2,
) -> DataFrame:
    """``df`` plus ``out`` = ``value`` / total of ``value`` within ``within`` x 100, rounded half up.

    Meant for aggregated frames (a few rows per group): the window total is computed over those
    rows, never over raw facts.
    """
    w = Window.partitionBy(*within) if within else Window.partitionBy()
    total = F.sum(value).over(w)
    return df.withColumn(out, ratio_half_up(F.col(value), total, scale=scale, factor=100))
