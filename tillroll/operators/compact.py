"""Collapse repeated rows into counts, and expand them back.

Fact tables without a key (purchases, order lines) carry legitimate repeats and hot entities
(one customer may own a large share of all rows). Grouping to ``(entity, day, item) -> n`` first
is a map-side-combined aggregate: a hot customer's rows shrink to at most one row per distinct
day and item in each task before anything is shuffled. Joins and windows keyed by the entity
then run on this compact frame, and ``expand_counts`` restores row-level output where a report
needs one row per original row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1000


def counted(df: DataFrame, cols: Sequence[str], name: str = "n") -> DataFrame:
    """One row per distinct ``cols`` value with ``name`` = how many input rows had it."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def expand_counts(df: DataFrame, name: str = "n", block: int = BLOCK) -> DataFrame:
    """Repeat each row ``name`` times and drop the count column (the inverse of ``counted``).

    A large count is cut into blocks of blocks, the last of at most ``block`` rows. The blocks are
    dealt out over the tasks before they are written out as rows, so a hot entity keeps no task busy
    alone and no row ever carries a long array.
    """
    size = F.col(name).cast("long")
    parts = df.withColumn("_rest", size).withColumn("_part", F.lit(0).cast("long"))
    for unit in (block**3, block**2, block):
        # Number of the piece and its share of the count: full units, then what is left.
        pieces = F.sequence(F.lit(0).cast("long"), F.floor((F.col("_rest") - 1) / unit).cast("long"))
        parts = parts.where("_rest > 0").withColumn("_piece", F.explode(pieces))
        parts = parts.withColumns(
            {
                "_rest": F.least(F.lit(unit).cast("long"), F.col("_rest") - F.col("_piece") * unit),
                "_part": F.xxhash64("_part", "_piece"),
            }
        ).drop("_piece")
    # A fixed number of tasks: sized by what goes in, they would be merged into too few.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = parts.repartition(tasks, *df.columns, "_part")
    return dealt.withColumn("_row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_rest")))).drop(
        "_row", "_rest", "_part", name
    )
