"""Table writers: replace-on-rerun tables and single-pass quarantine.

Stored tables live under the session's ``spark.sql.warehouse.dir``, which a cluster points at
shared storage. A table has a folder for each source it was made from, so results of different
sources never meet. A run writes a new version there; readers take the newest version that is
complete. A failed run therefore leaves the table as it was, and results that were returned but not
read yet stay valid. Earlier versions are kept until storage is cleaned up. The newest result is
also a temporary view of the session, under the table's name.

``replace_with_quarantine`` writes valid and rejected rows in ONE job: the frame is tagged with
a ``row_status`` column ('valid' or the rejection reason) and written partitioned by it. The
input is scanned once, rejected rows land in one folder per reason, and readers of the clean
table prune to the ``row_status=valid`` folder.
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATUS = "row_status"
VALID = "valid"


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of stored tables: the session's warehouse directory."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def stored_path(spark: SparkSession, name: str, source: str = "") -> str:
    """Location of stored table ``name`` made from the tables in folder ``source``."""
    tag = f"_{hashlib.sha1(source.rstrip('/').encode()).hexdigest()[:12]}" if source else ""
    return f"{warehouse_root(spark)}/{name}{tag}"


def _new_version(path: str) -> str:
    return f"{path}/version_{time.time_ns():020d}"


def newest_version(spark: SparkSession, path: str) -> str:
    """Folder of the newest complete version of a stored table; raises ``FileNotFoundError`` without one."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/version_*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    if not found:
        raise FileNotFoundError(f"no complete version of a stored table in {path}")
    return max(f.getPath().getParent().toString() for f in found)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder as the cluster names it.

    That is ``spark.checkpoint.dir``, else the folder given to ``setCheckpointDir`` (Spark keeps
    each application's checkpointed data in a fresh subfolder of it; the folder itself stays the
    same across applications, which is what a restarted stream needs to find its progress). A
    session that names neither gets ``_checkpoints`` under its warehouse directory. The context
    gets a checkpoint directory if it has none, so ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and current:
        root = current.rstrip("/").rsplit("/", 1)[0]
    if not root:
        root = f"{warehouse_root(spark)}/_checkpoints"
    if not current:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def _read_back(spark: SparkSession, path: str, schema: T.StructType, columns: Sequence[str]) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*columns)


def replace_table(df: DataFrame, name: str, source: str = "", partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as the newest version of stored table ``name``, and read it back.

    ``source`` is the folder of the tables that it was made from.
    """
    spark = df.sparkSession
    path = _new_version(stored_path(spark, name, source))
    df.write.partitionBy(*partition_by).parquet(path)
    stored = _read_back(spark, path, df.schema, df.columns)
    stored.createOrReplaceTempView(name)
    return stored


def replace_with_quarantine(
    df: DataFrame,
    name: str,
    reason: Column,
    source: str = "",
    partition_by: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Store valid rows and rejected rows of ``df`` in one pass, as the newest version of ``name``.

    ``reason`` is NULL for a valid row and a short code (safe as a folder name) for a rejected
    one. Returns ``(valid, rejected)`` read back from storage; ``rejected`` carries the code in
    a ``reason`` column. The session's view ``name`` shows the valid rows.
    """
    spark = df.sparkSession
    path = _new_version(stored_path(spark, name, source))
    tagged = df.withColumn(STATUS, F.coalesce(reason, F.lit(VALID)))
    tagged.write.partitionBy(STATUS, *partition_by).parquet(path)
    stored = spark.read.schema(tagged.schema).parquet(path)
    valid = stored.where(F.col(STATUS) == VALID).select(*df.columns)
    rejected = stored.where(F.col(STATUS) != VALID).select(*df.columns, F.col(STATUS).alias("reason"))
    valid.createOrReplaceTempView(name)
    return valid, rejected


def read_stored(spark: SparkSession, name: str, source: str = "", schema: T.StructType | None = None) -> DataFrame:
    """Read the newest version of a stored table; ``schema`` pins its types."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(newest_version(spark, stored_path(spark, name, source)))
