"""Reports kept current as rows arrive.

Both reports are streaming aggregations whose state is one row per key (an hour of order time,
or a customer), so state grows with the number of keys, never with the number of rows. No
watermark is applied: lines arriving days late still count in their own hour. Results are
upserted per key into a Parquet table (see ``upsert``), and progress is checkpointed under the
cluster's checkpoint folder so a restarted job resumes without applying a row twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.ledger import flow
from tillroll.streaming.sources import stream_locations, stream_table
from tillroll.streaming.upsert import DEFAULT_BUCKETS, read_current, run_upserting

HOURLY_KEY = ["hour_start"]
BALANCE_KEY = ["customer_id"]
HOURLY_COLUMNS = ["hour_start", "num_of_pizzas"]
BALANCE_COLUMNS = ["customer_id", "balance", "last_txn_date", "txn_count"]


def hour_start(ts: Column) -> Column:
    """The order time truncated to its hour, kept as a local (time-zone-free) timestamp."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0).cast("decimal(8,6)")
    )


def hourly_volume_aggregate(lines: DataFrame) -> DataFrame:
    """Pizzas per hour of order time (works on a batch or a streaming frame)."""
    return lines.groupBy(hour_start(F.col("order_time")).alias("hour_start")).agg(
        F.count(F.lit(1)).cast("long").alias("num_of_pizzas")
    )


def balance_aggregate(txns: DataFrame) -> DataFrame:
    """Per customer: balance (NULL amounts add 0), latest posting date and postings seen."""
    return txns.groupBy("customer_id").agg(
        F.sum(F.coalesce(flow(), F.lit(0))).cast("long").alias("balance"),
        F.max("txn_date").alias("last_txn_date"),
        F.count(F.lit(1)).cast("long").alias("txn_count"),
    )


def hourly_volume_stream(
    spark: SparkSession,
    data_dir: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Bring the hourly pizza counts of ``output`` up to date with the lines of ``data_dir``."""
    lines = stream_table(spark, data_dir, "pizza_order_lines", max_files_per_trigger)
    run_upserting(hourly_volume_aggregate(lines), HOURLY_KEY, output, checkpoint, buckets)
    return read_current(spark, output, HOURLY_COLUMNS)


def balance_stream(
    spark: SparkSession,
    data_dir: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Bring the per-customer balances of ``output`` up to date with the postings of ``data_dir``."""
    txns = stream_table(spark, data_dir, "account_txns", max_files_per_trigger)
    run_upserting(balance_aggregate(txns), BALANCE_KEY, output, checkpoint, buckets)
    return read_current(spark, output, BALANCE_COLUMNS)


def hourly_volume_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly volume stream over ``data_dir`` to the end of its input; return the table."""
    output, checkpoint = stream_locations(spark, "delivery_hourly_volume_stream", data_dir)
    return hourly_volume_stream(spark, data_dir, output, checkpoint)


def balance_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the balance stream over ``data_dir`` to the end of its input; return the table."""
    output, checkpoint = stream_locations(spark, "ledger_balance_stream", data_dir)
    return balance_stream(spark, data_dir, output, checkpoint)


HOURLY_VOLUME_STREAM_SQL = """
SELECT date_trunc('hour', order_time)::TIMESTAMP AS hour_start, CAST(COUNT(*) AS BIGINT) AS num_of_pizzas
FROM pizza_order_lines GROUP BY 1
"""

BALANCE_STREAM_SQL = """
SELECT customer_id,
       CAST(SUM(COALESCE(CASE WHEN txn_type IN ('purchase', 'withdrawal') THEN -txn_amount ELSE txn_amount END, 0))
            AS BIGINT) AS balance,
       MAX(txn_date) AS last_txn_date, CAST(COUNT(*) AS BIGINT) AS txn_count
FROM account_txns GROUP BY customer_id
"""
