"""Column expressions shared by the jobs."""

from tillroll.functions.calendar import (
    day_mod_7_label,
    day_of_month_week,
    month_end,
    month_name,
    short_day_first_date,
    weekday_name,
)
from tillroll.functions.numeric import percent, ratio_half_up, round_half_up, trunc_div
from tillroll.functions.text import (
    bad_tokens_of,
    clean_text,
    id_list,
    ids_of,
    is_missing,
    leading_decimal,
    leading_int,
    null_if_missing,
    parse_timestamp,
    parsed_list,
    tokens,
)

__all__ = [
    "bad_tokens_of",
    "clean_text",
    "day_mod_7_label",
    "day_of_month_week",
    "id_list",
    "ids_of",
    "is_missing",
    "leading_decimal",
    "leading_int",
    "month_end",
    "month_name",
    "null_if_missing",
    "parse_timestamp",
    "parsed_list",
    "percent",
    "ratio_half_up",
    "round_half_up",
    "short_day_first_date",
    "tokens",
    "trunc_div",
    "weekday_name",
]
