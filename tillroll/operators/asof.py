"""As-of matching: the nearest event day on one side of an anchor date, ties kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_event_day(
    events: DataFrame,
    anchors: DataFrame,
    key: str,
    event_time: str,
    anchor_time: str,
    direction: str = "forward",
    inclusive: bool = True,
) -> DataFrame:
    """Rows of ``events`` on the nearest ``event_time`` to each key's ``anchor_time``.

    ``forward`` keeps the earliest event at or after the anchor (strictly after unless
    ``inclusive``); ``backward`` keeps the latest event before it (at or before if
    ``inclusive``). All events on that day are kept, with the anchor columns attached. Keys
    without an anchor or without a qualifying event are absent.

    ``events`` should be compact (one row per key, day and item with a count), so the window
    over a key stays small however many raw rows the key has.
    """
    joined = events.join(anchors, key, "inner")
    et, at = F.col(event_time), F.col(anchor_time)
    if direction == "forward":
        cond = et >= at if inclusive else et > at
        pick = F.min
    elif direction == "backward":
        cond = et <= at if inclusive else et < at
        pick = F.max
    else:
        raise ValueError(f"direction must be 'forward' or 'backward', not {direction!r}")
    eligible = joined.where(cond)
    nearest = pick(event_time).over(Window.partitionBy(key))
    return eligible.withColumn("_nearest", nearest).where(et == F.col("_nearest")).drop("_nearest")
