"""Period arithmetic: gaps in a numbered calendar, trailing windows, before/after impact."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def missing_periods(df: DataFrame, col: str, lo: int, hi: int, out: str = "period") -> DataFrame:
    """Integers ``lo..hi`` that are the ``col`` value of no row of ``df``."""
    spark = df.sparkSession
    present = df.select(F.col(col).cast("long").alias("id")).where(F.col("id").isNotNull()).distinct()
    every = spark.range(lo, hi + 1)
    return every.join(present, "id", "left_anti").select(F.col("id").cast("int").alias(out))


def trailing_total(
    daily: DataFrame,
    day: str,
    value: str,
    anchors: Sequence[dt.date],
    days: int,
    spark: SparkSession | None = None,
) -> DataFrame:
    """For each anchor m: the sum of ``value`` over days d with ``m - days <= d < m``.

    ``daily`` should hold one row per day (a daily total), so expanding each day into the
    ``days`` anchors it could serve stays small; the result is an equi-grouping, not a range
    join. Anchors whose span holds no day get NULL. Returns ``anchor, total``.
    """
    spark = spark or daily.sparkSession
    d = F.col(day)
    candidates = F.sequence(F.date_add(d, 1), F.date_add(d, days))
    spread = (
        daily.select(F.explode(candidates).alias("anchor"), F.col(value).alias("_v"))
        .where(F.col("anchor").isin(*anchors))
        .groupBy("anchor")
        .agg(F.sum("_v").alias("total"))
    )
    schema = T.StructType([T.StructField("anchor", T.DateType(), False)])
    anchor_df = spark.createDataFrame([(a,) for a in anchors], schema)
    return anchor_df.join(spread, "anchor", "left")


def before_after(
    df: DataFrame,
    year: str,
    period: str,
    value: str,
    event_period: int,
    spans: Sequence[int],
    years: Sequence[int] | None = None,
    by: Sequence[str] = (),
    periods_in_year: int = 53,
) -> DataFrame:
    """Totals of ``value`` in the ``k`` periods before and from ``event_period``, per year and span.

    For span k: before covers periods ``event_period - k .. event_period - 1`` and after covers
    ``event_period .. event_period + k - 1`` of the same year. One scan: the rows are reduced to
    per-period totals (map-side combined), each total is fanned out to the spans it falls in,
    and a second small aggregate gives ``year, span, *by, before, after``. With ``years`` and
    without ``by``, every listed year and span has a row, with totals of 0 if nothing falls in it.

    Spans must stay inside periods ``1..periods_in_year``: a span that would reach into the
    previous or next year is rejected rather than silently cut short.
    """
    if not spans or min(spans) < 1:
        raise ValueError(f"spans must be positive, got {list(spans)}")
    widest = max(spans)
    lo, hi = event_period - widest, event_period + widest - 1
    if lo < 1 or hi > periods_in_year:
        raise ValueError(
            f"a {widest}-period span around period {event_period} covers {lo}..{hi}, "
            f"outside 1..{periods_in_year}"
        )
    rows = df.where(F.col(period).between(lo, hi))
    if years is not None:
        rows = rows.where(F.col(year).isin(*years))
    per_period = rows.groupBy(year, period, *by).agg(F.sum(value).alias("_v"))
    p = F.col(period)
    fanned = per_period.withColumn("span", F.explode(F.array(*[F.lit(k) for k in spans])))
    in_before = (p >= F.lit(event_period) - F.col("span")) & (p < F.lit(event_period))
    in_after = (p >= F.lit(event_period)) & (p < F.lit(event_period) + F.col("span"))
    fanned = fanned.where(in_before | in_after)
    totals = fanned.groupBy(year, "span", *by).agg(
        F.coalesce(F.sum(F.when(in_before, F.col("_v"))), F.lit(0)).cast("long").alias("before"),
        F.coalesce(F.sum(F.when(in_after, F.col("_v"))), F.lit(0)).cast("long").alias("after"),
    )
    if years is None or by:
        return totals
    listed = df.sparkSession.createDataFrame(
        [(y, k) for y in years for k in spans], T.StructType([df.schema[year], totals.schema["span"]])
    )
    return listed.join(totals, [year, "span"], "left").fillna(0, ["before", "after"])
