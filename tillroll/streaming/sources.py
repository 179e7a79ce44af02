"""Streaming readers over the declared input tables.

A table is one Parquet file or a folder of Parquet files. A folder is streamed directly, and
new files landing in it are picked up by later micro-batches. A single file is streamed by
listing its parent folder with a file-name filter, since Spark's file source needs a folder.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources import SCHEMAS, checkpoint_root, stored_path, table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over table ``name`` of ``data_dir`` with its declared schema."""
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, file_name = posixpath.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", file_name).parquet(folder)


def stream_locations(spark: SparkSession, name: str, data_dir: str) -> tuple[str, str]:
    """Output table and checkpoint folder of stream ``name`` over ``data_dir``.

    The output lives with the stored tables, keyed by the source folder, so two sources never
    share results. The progress lives under the cluster's checkpoint folder, keyed by the source
    folder and the output table together: a stream's progress only means something for the table
    it was written into, so a new table (another warehouse, say) starts from the beginning
    instead of resuming past rows it never received.
    """
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    output = stored_path(spark, f"live_{name}_{tag}")
    run = hashlib.sha1(f"{data_dir.rstrip('/')}|{output}".encode()).hexdigest()[:12]
    return output, f"{checkpoint_root(spark)}/streams/{name}_{run}"
