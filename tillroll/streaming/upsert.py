"""Keyed upsert sink for streaming aggregates.

A streaming aggregation in ``update`` mode emits, per micro-batch, the full current value of
every key the batch touched (the running totals live in Spark's state store). This sink writes
those rows into a Parquet table that holds one row per key, replacing each key's previous row:

- Rows are filed under a bucket, ``pmod(hash(key), buckets)``. A micro-batch writes the buckets it
  touches anew, into a folder of its own: their old rows whose key is not in the batch, and the
  batch's rows. Then the table changes over to the new buckets in one step (see
  ``tillroll.sources.versions``). A run that is cut off before leaves the table as it was, and
  readers never see half a batch.
- A micro-batch is computed once: it is kept while its buckets are merged. Its rows are grouped by
  bucket before the write, so a bucket is one file.
- Replaying a micro-batch after a failure writes the same rows again: the sink is idempotent,
  and with the stream's checkpointed offsets and state each input row is applied exactly once.
- Replaced buckets stay on disk until the storage is cleaned up.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.sources.versions import commit, newest, read_version, write_folder

BUCKET = "_bucket"
DEFAULT_BUCKETS = 64


def _bucketed(df: DataFrame, key: Sequence[str], buckets: int) -> DataFrame:
    return df.withColumn(BUCKET, F.pmod(F.hash(*key), F.lit(buckets)))


def read_current(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The upserted table as it stands, without its bucket column."""
    df = read_version(spark, path, newest(spark, path))
    cols = list(columns) if columns is not None else [c for c in df.columns if c != BUCKET]
    return df.select(*cols)


def upsert(batch: DataFrame, path: str, key: Sequence[str], buckets: int = DEFAULT_BUCKETS) -> None:
    """Replace the rows of ``path`` whose key appears in ``batch`` with the batch rows.

    Choose ``buckets`` for the number of keys expected: a batch rewrites each bucket that it touches.
    """
    spark = batch.sparkSession
    updates = _bucketed(batch, key, buckets).persist()
    try:
        current = newest(spark, path)
        touched = {f"{BUCKET}={row[0]}" for row in updates.select(BUCKET).distinct().collect()}
        old = [f for f in current.folders if f.rsplit("/", 1)[-1] in touched]
        merged = updates
        if old:
            kept = read_version(spark, path, current, old).join(updates.select(*key), list(key), "left_anti")
            merged = kept.unionByName(updates)
        folders = [f for f in current.folders if f not in old]
        if touched:
            new = write_folder(merged.repartition(BUCKET), path, [BUCKET])
            folders += [f"{new}/{bucket}" for bucket in sorted(touched)]
        commit(spark, path, replace(current, columns=updates.schema.json(), folders=tuple(folders)))
    finally:
        updates.unpersist()


def upsert_sink(path: str, key: Sequence[str], buckets: int = DEFAULT_BUCKETS) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that upserts each micro-batch into ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, path, key, buckets)

    return write


def run_upserting(
    aggregate: DataFrame,
    key: Sequence[str],
    output: str,
    checkpoint: str,
    buckets: int = DEFAULT_BUCKETS,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start ``aggregate`` (a streaming aggregation) in update mode into an upserted table.

    With ``available_now`` the query processes everything that has arrived, in as many
    micro-batches as the source allows, and this call waits for it to finish; otherwise it runs
    on ``processing_time`` triggers until stopped. Restarting with the same ``checkpoint``
    resumes after the last committed micro-batch. Without any input the table is empty.
    """
    spark, empty = aggregate.sparkSession, newest(aggregate.sparkSession, output)
    if empty.columns is None:
        commit(spark, output, replace(empty, columns=_bucketed(aggregate, key, buckets).schema.json()))
    writer = (
        aggregate.writeStream.outputMode("update")
        .foreachBatch(upsert_sink(output, key, buckets))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=processing_time or "1 minute").start()
