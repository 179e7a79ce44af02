"""Reusable DataFrame building blocks."""

from tillroll.operators.asof import nearest_event_day
from tillroll.operators.compact import counted, expand_counts
from tillroll.operators.periods import before_after, missing_periods, trailing_total
from tillroll.operators.ranking import keep_group_max, top_k
from tillroll.operators.running import running_sum
from tillroll.operators.sequences import state_as_of, with_successor
from tillroll.operators.shares import share_of_total

__all__ = [
    "before_after",
    "counted",
    "expand_counts",
    "keep_group_max",
    "missing_periods",
    "nearest_event_day",
    "running_sum",
    "share_of_total",
    "state_as_of",
    "top_k",
    "trailing_total",
    "with_successor",
]
