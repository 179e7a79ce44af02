"""How accounts develop: stays on storage nodes, overdrafts, and the storage that balances will call for.

All of it comes from one row per customer and day, or customer and allocation, which Spark combines
before it shuffles. The forecast needs no row for days on which nothing happened: what a change of a
balance adds to the sums of a trend line follows from its day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.plans.ledger import KEY, flow, load

FORECAST_DAYS = 30


def node_stays(nodes: DataFrame) -> DataFrame:
    """Each customer's uninterrupted stays on a node, from one allocation elsewhere to the next.

    Of allocations that start on one day the one with the highest region, then node, counts.
    """
    counted = nodes.groupBy(KEY, "start_date").agg(F.max(F.struct("region_id", "node_id")).alias("at"))
    order = Window.partitionBy(KEY).orderBy("start_date")
    moved = ~F.col("at").eqNullSafe(F.lag("at").over(order))
    stays = (
        counted.withColumn("moved", moved)
        .withColumn("stay", F.count_if("moved").over(order))
        .groupBy(KEY, "stay")
        .agg(F.min("at").alias("at"), F.min("start_date").alias("start_date"), F.count(F.lit(1)).alias("allocations"))
    )
    end = F.date_sub(F.lead("start_date").over(order), 1)
    return stays.withColumn("end_date", end).select(
        KEY, "at.region_id", "at.node_id", "start_date", "end_date", F.datediff("end_date", "start_date").alias("days"), "allocations"
    )


def node_stays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return node_stays(load(spark, data_dir).nodes)


NODE_STAYS_SQL = """
WITH a AS (SELECT customer_id, start_date, region_id, node_id FROM node_allocations
           QUALIFY row_number() OVER (PARTITION BY customer_id, start_date ORDER BY region_id DESC, node_id DESC) = 1),
m AS (SELECT *, CASE WHEN lag(region_id) OVER w IS NOT DISTINCT FROM region_id AND lag(node_id) OVER w IS NOT DISTINCT FROM node_id
                     THEN 0 ELSE 1 END AS moved FROM a WINDOW w AS (PARTITION BY customer_id ORDER BY start_date)),
s AS (SELECT *, SUM(moved) OVER (PARTITION BY customer_id ORDER BY start_date) AS stay FROM m),
g AS (SELECT customer_id, region_id, node_id, MIN(start_date) AS start_date, COUNT(*) AS allocations
      FROM s GROUP BY customer_id, stay, region_id, node_id),
e AS (SELECT *, lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date) - 1 AS end_date FROM g)
SELECT customer_id, region_id, node_id, start_date, CAST(end_date AS DATE) AS end_date,
       CAST(end_date - start_date AS INTEGER) AS days, allocations FROM e
"""


def _daily_balances(txns: DataFrame) -> DataFrame:
    """Each customer's balance at the end of every day with a posting, and the one before."""
    order = Window.partitionBy(KEY).orderBy("txn_date")
    daily = txns.groupBy(KEY, "txn_date").agg(F.coalesce(F.sum(flow()), F.lit(0)).alias("flow"))
    balance = F.sum("flow").over(order)
    return daily.select(KEY, "txn_date", balance.alias("balance"), (balance - F.col("flow")).alias("before"))


def overdraft_periods(txns: DataFrame) -> DataFrame:
    """Every unbroken period in which a customer's balance is below zero, its length and lowest point.

    A period that lasts on the last day of the table has no end, and its days count up to then.
    """
    last_day = txns.agg(F.max("txn_date")).scalar()
    order = Window.partitionBy(KEY).orderBy("txn_date")
    turned = (F.col("balance") < 0) != (F.col("before") < 0)
    spans = (
        _daily_balances(txns)
        .withColumn("span", F.count_if(turned).over(order))
        .groupBy(KEY, "span")
        .agg(F.min("txn_date").alias("start_date"), F.min("balance").alias("lowest_balance"))
    )
    end = F.date_sub(F.lead("start_date").over(Window.partitionBy(KEY).orderBy("start_date")), 1)
    days = F.datediff(F.coalesce("end_date", last_day), "start_date") + 1
    overdrawn = spans.withColumn("end_date", end).where("lowest_balance < 0")
    return overdrawn.select(KEY, "start_date", "end_date", days.alias("days"), F.col("lowest_balance").cast("long").alias("lowest_balance"))


def overdraft_periods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return overdraft_periods(load(spark, data_dir).txns)


_SQL_DAILY = """
WITH f AS (SELECT customer_id, txn_date, SUM(COALESCE(CASE WHEN txn_type IN ('purchase', 'withdrawal') THEN -txn_amount
                  ELSE txn_amount END, 0)) AS flow FROM account_txns GROUP BY 1, 2),
l AS (SELECT MAX(txn_date) AS last_day FROM account_txns),
"""

OVERDRAFT_PERIODS_SQL = _SQL_DAILY + """
c AS (SELECT customer_id, CAST(d AS DATE) AS d FROM (SELECT customer_id, MIN(txn_date) AS first FROM f GROUP BY 1), l,
      LATERAL unnest(generate_series(first, last_day, INTERVAL 1 DAY)) AS t(d)),
b AS (SELECT c.customer_id, d, SUM(COALESCE(flow, 0)) OVER (PARTITION BY c.customer_id ORDER BY d) AS balance
      FROM c LEFT JOIN f ON f.customer_id = c.customer_id AND f.txn_date = d),
i AS (SELECT *, d - CAST(row_number() OVER (PARTITION BY customer_id ORDER BY d) AS INTEGER) AS island FROM b WHERE balance < 0)
SELECT customer_id, MIN(d) AS start_date, CASE WHEN MAX(d) < ANY_VALUE(last_day) THEN MAX(d) END AS end_date,
       CAST(COUNT(*) AS INTEGER) AS days, CAST(MIN(balance) AS BIGINT) AS lowest_balance
FROM i, l GROUP BY customer_id, island
"""


def storage_forecast(txns: DataFrame, nodes: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """The data storage that each region will need on each of the next ``days`` days.

    A region needs what its customers hold, overdrawn accounts nothing. The forecast goes on along the
    straight line that fits the last ``days`` days best, quiet ones included; a customer belongs to the
    region of their latest allocation.
    """
    last_day = txns.agg(F.max("txn_date")).scalar()
    # A change on day i of the past days counts on every day x from i to days - 1.
    day = F.greatest(F.lit(0), F.datediff("txn_date", last_day) + days - 1)
    change = F.greatest("balance", F.lit(0)) - F.greatest("before", F.lit(0))
    per_customer = (
        _daily_balances(txns)
        .select(KEY, change.alias("change"), day.alias("day"))
        .groupBy(KEY)
        .agg(
            F.sum(F.col("change") * (days - F.col("day"))).alias("y"),
            F.sum(F.col("change") * (days * (days - 1) - F.col("day") * (F.col("day") - 1))).alias("xy_twice"),
        )
    )
    regions = nodes.groupBy(KEY).agg(F.max(F.struct("start_date", "region_id")).alias("latest"))
    sums = per_customer.join(regions, KEY, "left").groupBy(F.col("latest.region_id").alias("region_id")).agg(
        F.sum("y").cast("double").alias("y"), (F.sum("xy_twice") / 2).cast("double").alias("xy")
    )
    middle = (days - 1) / 2
    slope = (F.col("xy") - middle * F.col("y")) / (days * (days * days - 1) / 12)
    ahead = sums.select("*", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("ahead"))
    trend = F.col("y") / days + slope * (F.col("ahead") + days - 1 - middle)
    return ahead.select("region_id", F.date_add(last_day, F.col("ahead")).alias("forecast_date"), F.greatest(trend, F.lit(0.0)).alias("data_required"))


def storage_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = load(spark, data_dir)
    return storage_forecast(tables.txns, tables.nodes)


STORAGE_FORECAST_SQL = _SQL_DAILY + """
r AS (SELECT customer_id, region_id FROM node_allocations
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY start_date DESC, region_id DESC) = 1),
p AS (SELECT x, last_day - 29 + CAST(x AS INTEGER) AS d FROM l, range(30) AS t(x)),
b AS (SELECT customer_id, x, SUM(CASE WHEN txn_date <= d THEN flow ELSE 0 END) AS balance FROM f, p GROUP BY 1, 2),
n AS (SELECT region_id, x, SUM(GREATEST(balance, 0)) AS need FROM b LEFT JOIN r USING (customer_id) GROUP BY 1, 2),
t AS (SELECT region_id, regr_slope(need, x) AS slope, regr_intercept(need, x) AS start FROM n GROUP BY 1)
SELECT region_id, CAST(last_day + CAST(k AS INTEGER) AS DATE) AS forecast_date, GREATEST(start + slope * (29 + k), 0) AS data_required
FROM t, l, range(1, 31) AS s(k)
"""
