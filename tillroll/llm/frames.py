"""Helpers for frames of texts: a function over whole Arrow columns, and column names not yet taken."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema


ROWS_AT_ONCE = 200
BROADCAST_ROWS = 1_000_000
CACHED_BYTES = 64 << 20
ENTRY_BYTES = 150  # of a dictionary, for a word and a small tuple


def values(texts: pa.Array) -> Iterator[str | None]:
    """The texts as Python strings, few at a time: together they can take several times the batch."""
    for i in range(0, len(texts), ROWS_AT_ONCE):
        yield from texts.slice(i, ROWS_AT_ONCE).to_pylist()


class Remembered(dict):
    """Results by word, which are forgotten together once they take more than ``CACHED_BYTES``.

    Makes room between texts only, so beyond the limit it holds the words of one text at most.
    """

    used = 0

    def make_room(self) -> None:
        if self.used > CACHED_BYTES:
            self.clear()
            self.used = 0

    def keep(self, word: str | bytes, result: object, *parts: str | bytes) -> None:
        """``parts`` are the strings in ``result``."""
        self[word] = result
        self.used += ENTRY_BYTES + sum(map(sys.getsizeof, (word, *parts)))


def map_texts(
    docs: DataFrame,
    text: str,
    keep: Sequence[str],
    results: pa.Schema,
    function: Callable[[pa.Array], list[pa.Array]],
) -> DataFrame:
    """The columns ``keep`` of ``docs`` and those that ``function`` makes of the column ``text``.

    ``function`` gets the texts of a batch, nulls included, and returns a value per text for each
    column of ``results``.
    """
    names = [*keep, *results.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *function(batch.column(0))], names=names)

    kept = [F.col(f"`{c}`").alias(f"kept_{i}") for i, c in enumerate(keep)]
    schema = T.StructType([*(docs.schema[c] for c in keep), *from_arrow_schema(results).fields])
    return docs.select(F.col(f"`{text}`").alias("text"), *kept).mapInArrow(run, schema)


def unused_prefix(df: DataFrame, start: str = "_") -> str:
    """A prefix that no column of ``df`` begins with, whatever the case of its letters."""
    taken = [c.lower() for c in df.columns]
    while any(c.startswith(start) for c in taken):
        start += "_"
    return start


def if_small(df: DataFrame) -> DataFrame:
    """``df``, marked for broadcast if it has at most ``BROADCAST_ROWS`` rows of a few numbers."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
