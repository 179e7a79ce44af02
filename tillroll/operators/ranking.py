"""Deterministic top-k and rank-1-with-ties selections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int = 1, by: Sequence[str] = ()) -> DataFrame:
    """The first ``k`` rows by ``order``, globally or per ``by`` group.

    ``order`` should end in columns that make it total, so the pick is deterministic. Globally
    this plans as ``TakeOrderedAndProject`` (no full sort); per group as a window with an early
    group limit on both sides of the shuffle.
    """
    if not by:
        return df.orderBy(*order).limit(k)
    rn = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("_rn", rn).where(F.col("_rn") <= k).drop("_rn")


def keep_group_max(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Rows whose ``value`` equals the highest ``value`` of their ``by`` group; ties all kept.

    Meant for already-aggregated frames (one row per group member), so the window's partitions
    stay small even for a hot group key.
    """
    best = F.max(value).over(Window.partitionBy(*by))
    return df.withColumn("_best", best).where(F.col(value) == F.col("_best")).drop("_best")
