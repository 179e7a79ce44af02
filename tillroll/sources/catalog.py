"""Stored tables that any later session finds by name, without a database.

A table's name is a folder under the warehouse directory (see ``versions`` for what it holds). Tables
are created, appended to, replaced and dropped by name. A write that fails leaves the table as it was,
and of two that run at once none is lost. In the session that writes it, a table is also a view of its
name; ``attach_tables`` makes such views of all tables in any session. Dropping a table takes its name
away and keeps its files until the storage is cleaned up.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.sources.sinks import warehouse_root
from tillroll.sources.tables import check_schema
from tillroll.sources.versions import (
    Version,
    VersionTaken,
    commit,
    full_path,
    newest,
    read_version,
    write_folder,
)

FOLDER = "named_tables"


class NoSuchTable(LookupError):
    """No stored table has this name."""


def table_folder(spark: SparkSession, name: str) -> str:
    """Where the table ``name`` lies; letters, digits and underscores make a name, in any case."""
    if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
        raise ValueError(f"not a table name: {name!r}")
    return f"{warehouse_root(spark)}/{FOLDER}/{name.lower()}"


def table_version(spark: SparkSession, name: str) -> Version:
    """The newest version of a table; raises ``NoSuchTable`` if it was never made, or was dropped."""
    version = newest(spark, table_folder(spark, name))
    if version.columns is None:
        raise NoSuchTable(name)
    return version


def open_table(spark: SparkSession, name: str, version: Version | None = None) -> DataFrame:
    """The rows of a table, as of ``version`` if one is given."""
    return read_version(spark, table_folder(spark, name), version or table_version(spark, name))


def _change(spark: SparkSession, name: str, change: Callable[[Version], Version]) -> Version:
    """Add the version that ``change`` makes of the newest one, again if another writer was faster."""
    folder = table_folder(spark, name)
    while True:
        try:
            version = commit(spark, folder, change(newest(spark, folder)))
        except VersionTaken:
            continue
        if version.columns is None:
            spark.catalog.dropTempView(name)
        else:
            read_version(spark, folder, version).createOrReplaceTempView(name)
        return version


def create_table(spark: SparkSession, name: str, schema: T.StructType, partition_by: Sequence[str] = ()) -> Version:
    """Make an empty table, which replaces one of the same name."""
    made = Version(columns=schema.json(), partition_by=tuple(partition_by))
    return _change(spark, name, lambda old: replace(made, number=old.number))


def append_rows(df: DataFrame, name: str) -> Version:
    """Add the rows of ``df`` to a table that has the same columns; returns its new version.

    The rows are written once, before the table changes. The last folder of the version has them.
    """
    spark = df.sparkSession
    version = table_version(spark, name)
    schema = version.schema
    check_schema(name, schema, df.schema)
    check_schema(name, df.schema, schema)
    folder = write_folder(df.select(*(f"`{c}`" for c in schema.names)), table_folder(spark, name), version.partition_by)

    def added(old: Version) -> Version:
        if old.columns != version.columns:
            raise NoSuchTable(f"{name} was dropped or made anew meanwhile")
        return replace(old, folders=(*old.folders, folder))

    return _change(spark, name, added)


def replace_rows(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> Version:
    """Make a table of the columns and rows of ``df``, in place of one of the same name."""
    spark = df.sparkSession
    folder = write_folder(df, table_folder(spark, name), partition_by)
    made = Version(columns=df.schema.json(), folders=(folder,), partition_by=tuple(partition_by))
    return _change(spark, name, lambda old: replace(made, number=old.number))


def name_files(spark: SparkSession, name: str, path: str) -> Version:
    """Let a table show the Parquet files in ``path`` as they are; nothing is copied."""
    made = Version(columns=spark.read.parquet(path).schema.json(), folders=(full_path(spark, path),))
    return _change(spark, name, lambda old: replace(made, number=old.number))


def drop_table(spark: SparkSession, name: str) -> bool:
    """Take a table's name away; False if there was no such table."""
    if newest(spark, table_folder(spark, name)).columns is None:
        return False
    _change(spark, name, lambda old: Version(number=old.number))
    return True


def table_names(spark: SparkSession) -> list[str]:
    """The names of all tables that any session has stored."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{warehouse_root(spark)}/{FOLDER}/*")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or ()
    names = sorted(f.getPath().getName() for f in found)
    return [n for n in names if newest(spark, table_folder(spark, n)).columns is not None]


def attach_tables(spark: SparkSession) -> list[str]:
    """Make every stored table a view of its name in this session, for SQL; returns the names."""
    names = table_names(spark)
    for name in names:
        open_table(spark, name).createOrReplaceTempView(name)
    return names
