"""Running totals that never put a whole entity into one task.

A plain ``sum(...).over(partitionBy(customer).orderBy(date, id))`` sends every row of a customer
to one task; a treasury account holding a large share of all transactions then becomes one
enormous task. ``running_sum`` is a two-level prefix sum instead:

1. Each row gets a chunk number ``seq div chunk_size``. Rows are grouped to
   ``(key, day, chunk) -> chunk_total`` with map-side combining, a frame whose size is bounded
   by days and chunks, not by rows.
2. A window over that compact frame gives every chunk the total of all earlier chunks of its
   key (the offset).
3. The rows are joined to their chunk's offset and summed within the chunk only. The join and
   the window share one hash partitioning on ``(key, day, chunk)``, so the fact rows are shuffled
   once, and no task sees more than ``chunk_size`` rows of one key and day.

Ordering is by ``(day, seq)``; since the chunk grows with ``seq``, ``(day, chunk, seq)`` is the
same order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1 << 20


def running_sum(
    df: DataFrame,
    key: str,
    day: str,
    seq: str,
    value: str,
    out: str = "running",
    chunk_size: int = DEFAULT_CHUNK,
) -> DataFrame:
    """``df`` plus ``out`` = sum of ``value`` (NULL as 0) over the key's rows up to this one.

    Rows are ordered by ``day`` then ``seq``; ``seq`` must be a unique non-negative integer.
    """
    val = F.coalesce(F.col(value), F.lit(0))
    chunk = F.floor(F.col(seq).cast("double") / F.lit(float(chunk_size))).cast("long")
    tagged = df.withColumn("_chunk", chunk).withColumn("_val", val)
    totals = tagged.groupBy(key, day, "_chunk").agg(F.sum("_val").alias("_chunk_total"))
    before = Window.partitionBy(key).orderBy(day, "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        key, day, "_chunk", F.coalesce(F.sum("_chunk_total").over(before), F.lit(0)).alias("_offset")
    )
    within = (
        Window.partitionBy(key, day, "_chunk")
        .orderBy(seq)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined = tagged.join(offsets, [key, day, "_chunk"], "inner")
    result = joined.withColumn(out, F.col("_offset") + F.sum("_val").over(within))
    return result.drop("_chunk", "_val", "_offset")
