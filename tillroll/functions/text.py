"""Cleaning of hand-keyed text columns.

Raw operational tables mark a missing value as NULL, an empty string or the word ``null``, pad
values with blanks and append units to numbers (``12.3 km``, ``25mins``). These expressions turn
such text into typed values once, inside the scan's projection, so every later stage works on
clean columns and stays in whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that means "no value" once trimmed and lower-cased.
MISSING_MARKERS = ("", "null")

WHOLE_NUMBER = r"^[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when the text is NULL or, trimmed and lower-cased, one of the missing markers."""
    col = _col(c)
    return col.isNull() | F.lower(F.trim(col)).isin(*MISSING_MARKERS)


def null_if_missing(c: Column | str) -> Column:
    """The text unchanged, or NULL when it is a missing marker."""
    return F.when(~is_missing(c), _col(c))


def clean_text(c: Column | str) -> Column:
    """The trimmed text, or NULL when it is a missing marker."""
    return F.when(~is_missing(c), F.trim(_col(c)))


def leading_decimal(c: Column | str, dtype: str = "decimal(20,6)") -> Column:
    """The number a text starts with (``'12.3 km'`` gives 12.3), NULL if it starts otherwise."""
    digits = F.regexp_extract(F.trim(_col(c)), r"^([0-9]+(\.[0-9]+)?)", 1)
    return F.when(digits != "", digits).try_cast(dtype)


def leading_int(c: Column | str) -> Column:
    """The whole number a text starts with (``'120 minutes'`` gives 120), NULL if none."""
    digits = F.regexp_extract(F.trim(_col(c)), r"^([0-9]+)", 1)
    return F.when(digits != "", digits).try_cast("int")


def parse_timestamp(c: Column | str) -> Column:
    """Trimmed ``YYYY-MM-DD HH:MM:SS`` text as a timestamp without zone; NULL if unreadable."""
    text = F.trim(_col(c))
    shaped = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
    return F.when(shaped, text.try_cast("timestamp_ntz"))


def tokens(c: Column | str) -> Column:
    """Trimmed comma-separated tokens of a list text; an empty array for missing text."""
    split = F.transform(F.split(_col(c), ","), lambda t: F.trim(t))
    return F.when(is_missing(c), F.array().cast("array<string>")).otherwise(split)


def parsed_list(c: Column | str) -> Column:
    """``array<struct<token, id>>``: each token with the id it names, NULL if it is no whole number
    or one too large for an id."""
    return F.transform(
        tokens(c),
        lambda t: F.struct(t.alias("token"), F.when(t.rlike(WHOLE_NUMBER), t.try_cast("int")).alias("id")),
    )


def ids_of(parsed: Column) -> Column:
    """The ids of a parsed list, in written order with repeats."""
    return F.filter(F.transform(parsed, lambda p: p["id"]), lambda i: i.isNotNull())


def bad_tokens_of(parsed: Column) -> Column:
    """Number of non-empty tokens of a parsed list that name no id."""
    return F.size(F.filter(parsed, lambda p: (p["token"] != "") & p["id"].isNull()))


def id_list(c: Column | str) -> Column:
    """Whole-number ids of a comma-separated list, in written order with repeats.

    ``' 1 ,5'`` gives ``[1, 5]``, ``'2, 2'`` gives ``[2, 2]``; words, blanks and missing text
    contribute nothing, so the result is never NULL.
    """
    return ids_of(parsed_list(c))
