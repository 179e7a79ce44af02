"""Validated Parquet readers.

``read_table`` compares the declared schema with the schema stored in the file footer and
raises ``SchemaMismatch`` when a declared column is missing or has another type. Only the footer
is touched by the check; the data itself is read lazily as the declared columns, so column
pruning and filter pushdown still reach the Parquet scan.
"""

from __future__ import annotations

import os
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (one Parquet file or folder per table)."""
    return os.path.join(data_dir, f"{name}.parquet")


def check_schema(name: str, declared: T.StructType, stored: T.StructType) -> None:
    """Raise ``SchemaMismatch`` if ``stored`` lacks a declared column or types it differently."""
    stored_types = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored_types:
            problems.append(f"missing column {field.name!r}")
        elif stored_types[field.name] != field.dataType:
            problems.append(
                f"column {field.name!r} is {stored_types[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name!r}: " + "; ".join(problems))


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: T.StructType | None = None,
    view: str | None = None,
) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema, after checking the footer.

    ``view`` registers the result as a temporary view for SQL users.
    """
    declared = schema if schema is not None else SCHEMAS[name]
    path = table_path(data_dir, name)
    stored = spark.read.parquet(path)
    check_schema(name, declared, stored.schema)
    # The checked types equal the declared ones, so selecting the declared columns of the
    # footer-typed read is the declared read, without listing the files a second time.
    df = stored.select(*declared.fieldNames())
    if view:
        df.createOrReplaceTempView(view)
    return df


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    """Read several declared tables at once, keyed by name."""
    return {name: read_table(spark, data_dir, name) for name in names}


class TableSet:
    """The input tables of one business, by attribute.

    Built from DataFrames (``Tables(lines=df, ...)``) or with ``read(spark, data_dir)``, which
    reads each table from the folder (declared schema, footer checked) the first time a job uses
    it: a report that needs one table pays for one footer check and one file listing, not for
    the whole set. Subclasses name their tables in ``TABLES`` (attribute to stored table name).
    """

    TABLES: ClassVar[dict[str, str]] = {}

    def __init__(self, **frames: DataFrame) -> None:
        unknown = set(frames) - set(self.TABLES)
        if unknown:
            raise TypeError(f"{type(self).__name__} has no tables {sorted(unknown)}")
        self._frames = dict(frames)
        self._source: tuple[SparkSession, str] | None = None

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str):
        tables = cls()
        tables._source = (spark, data_dir)
        return tables

    def __getattr__(self, attr: str) -> DataFrame:
        if attr.startswith("_") or attr not in self.TABLES:
            raise AttributeError(attr)
        frames = self._frames
        if attr not in frames:
            if self._source is None:
                raise AttributeError(f"{type(self).__name__}.{attr} was not given")
            spark, data_dir = self._source
            frames[attr] = read_table(spark, data_dir, self.TABLES[attr])
        return frames[attr]
