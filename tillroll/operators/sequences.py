"""Change logs: successor states and point-in-time snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_successor(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    state: str,
    out: str = "next_state",
) -> DataFrame:
    """Each row plus ``out``, the ``state`` of the key's next row by ``order`` (NULL if last).

    The window is partitioned by the entity, so a successor never comes from another entity.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn(out, F.lead(state).over(w))


def state_as_of(
    df: DataFrame,
    key: str,
    time: str,
    state: str,
    at,
    out: str = "state",
) -> DataFrame:
    """One row per key: ``state`` of its latest row with ``time <= at``; equal times take the
    higher state. Keys with no such row are absent.

    A plain grouped ``max`` over ``struct(time, state)``, so hot keys are combined map-side.
    """
    latest = F.max(F.struct(F.col(time).alias("t"), F.col(state).alias("s")))
    return (
        df.where(F.col(time) <= F.lit(at))
        .groupBy(key)
        .agg(latest.alias("_latest"))
        .select(key, F.col("_latest.s").alias(out))
    )
