"""Neo-bank ledger: node allocations, transaction mix, balances and data allocation.

Inputs: ``node_allocations`` (validity intervals per customer, a sentinel end date for the
current one) and ``account_txns`` (one row per posting, unique ``txn_id``, back-dated rows,
one treasury customer holding a large share of all rows).

Plan shape: every per-customer question is answered from per-customer or per-(customer,
month) aggregates, which Spark combines map-side, so the hot treasury customer is reduced to a
handful of rows before any shuffle. Only the per-transaction running balance needs row order
inside a customer; it uses the chunked prefix sum of ``operators.running`` so no task ever
holds a whole customer. Bank-wide questions reduce to daily or monthly totals first; their
windows run over a few hundred rows, never over transactions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import month_end, month_name, ratio_half_up, round_half_up
from tillroll.operators import running_sum, top_k, trailing_total
from tillroll.sources import TableSet, replace_with_quarantine

KEY = "customer_id"
# Transaction types a clean ledger accepts; money leaves the account on the last two.
VALID_TYPES = ("deposit", "purchase", "withdrawal")
OUTFLOW_TYPES = ("purchase", "withdrawal")
DEPOSIT = "deposit"
# End date that marks the allocation a customer holds now.
OPEN_END = dt.date(9999, 12, 31)
# Month starts of the trailing 30-day allocation report and its window length.
TRAILING_ANCHORS = (dt.date(2020, 2, 1), dt.date(2020, 3, 1), dt.date(2020, 4, 1), dt.date(2020, 5, 1))
TRAILING_DAYS = 30
# Months of the real-time allocation report.
REALTIME_MONTHS = (1, 2, 3, 4)
# Simple interest: percent per year over days per year.
INTEREST_PERCENT = 6
DAYS_PER_YEAR = 365
# Growth test: closing balance above this percent of the opening deposit.
GROWTH_PERCENT = 5
PERCENTILES = (0.5, 0.8, 0.95)
# Relative rank error of the approximate percentiles (1 / accuracy).
APPROX_ACCURACY = 10000


class LedgerTables(TableSet):
    nodes: DataFrame
    txns: DataFrame

    TABLES = {
        "nodes": "node_allocations",
        "txns": "account_txns",
    }


def load(spark: SparkSession, data_dir: str) -> LedgerTables:
    """The ledger inputs, each read with its declared schema when a job first uses it."""
    return LedgerTables.read(spark, data_dir)


def flow() -> Column:
    """Signed amount: negative for purchases and withdrawals, positive for any other type."""
    amount = F.col("txn_amount")
    return F.when(F.col("txn_type").isin(*OUTFLOW_TYPES), -amount).otherwise(amount)


def _sum0(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def _days() -> Column:
    return F.datediff(F.col("end_date"), F.col("start_date"))


def closed_allocations(nodes: DataFrame) -> DataFrame:
    """Allocations that have ended: a real end date, not NULL and not the open-ended sentinel."""
    end = F.col("end_date")
    return nodes.where(end.isNotNull() & (end != F.lit(OPEN_END)))


_SQL_FLOW = "CASE WHEN txn_type IN ('purchase', 'withdrawal') THEN -txn_amount ELSE txn_amount END"


def _sql_half_up(num: str, den: str, scale: int) -> str:
    """DuckDB text for ``num / den`` rounded half away from zero on whole numbers, as a double."""
    unit = 10**scale
    q = f"((2 * {unit} * ABS({num}) + ABS({den})) // (2 * ABS({den})))"
    return f"CAST(SIGN({num}) * SIGN({den}) * {q} AS DOUBLE) / {unit}"


# --- scan and cleaning -------------------------------------------------------------------------


def scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both inputs (schemas checked), register them as views and preview ten postings."""
    t = load(spark, data_dir)
    t.nodes.createOrReplaceTempView("node_allocations")
    t.txns.createOrReplaceTempView("account_txns")
    return top_k(t.txns, [F.col(c).asc() for c in t.txns.columns], k=10)


SCAN_SQL = """
SELECT * FROM account_txns
ORDER BY txn_id, customer_id, txn_date, txn_type, txn_amount LIMIT 10
"""


def rejection_reason() -> Column:
    """Why a posting is unusable, or NULL for a valid one."""
    return (
        F.when(~F.col("txn_type").isin(*VALID_TYPES), F.lit("unknown_type"))
        .when(F.col("txn_amount").isNull(), F.lit("missing_amount"))
    )


def with_clean_flow(txns: DataFrame) -> DataFrame:
    """Postings plus ``flow``: the amount for deposits and minus the amount otherwise."""
    amount = F.col("txn_amount")
    signed = F.when(F.col("txn_type") == DEPOSIT, amount).otherwise(-amount)
    return txns.withColumn("flow", signed.cast("long"))


def clean_txns(txns: DataFrame) -> DataFrame:
    """Valid postings with their signed flow; repeats under distinct ids are kept."""
    return with_clean_flow(txns.where(rejection_reason().isNull()))


def clean_txns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid postings and quarantine the rest by reason, in one pass over the input."""
    txns = load(spark, data_dir).txns
    valid, _ = replace_with_quarantine(with_clean_flow(txns), "ledger_clean_txns", rejection_reason(), data_dir)
    return valid


CLEAN_TXNS_SQL = """
SELECT txn_id, customer_id, txn_date, txn_type, txn_amount,
       CAST(CASE WHEN txn_type = 'deposit' THEN txn_amount ELSE -txn_amount END AS BIGINT) AS flow
FROM account_txns
WHERE txn_type IN ('deposit', 'purchase', 'withdrawal') AND txn_amount IS NOT NULL
"""


# --- node allocations --------------------------------------------------------------------------


def unique_nodes(nodes: DataFrame) -> DataFrame:
    """The sorted distinct node ids."""
    return (
        nodes.where(F.col("node_id").isNotNull())
        .select(F.col("node_id").cast("int").alias("unique_nodes"))
        .distinct()
        .orderBy("unique_nodes")
    )


def unique_nodes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_nodes(load(spark, data_dir).nodes)


UNIQUE_NODES_SQL = """
SELECT DISTINCT CAST(node_id AS INTEGER) AS unique_nodes FROM node_allocations
WHERE node_id IS NOT NULL ORDER BY 1
"""


def nodes_by_region(nodes: DataFrame, distinct: bool = False) -> DataFrame:
    """Allocation rows with a node per region (``distinct=True`` counts distinct nodes)."""
    counter = F.count_distinct("node_id") if distinct else F.count("node_id")
    return nodes.groupBy("region_name").agg(counter.cast("long").alias("nodes_per_region"))


def nodes_by_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return nodes_by_region(load(spark, data_dir).nodes)


NODES_BY_REGION_SQL = """
SELECT region_name, CAST(COUNT(node_id) AS BIGINT) AS nodes_per_region
FROM node_allocations GROUP BY region_name
"""


def customers_by_region(nodes: DataFrame, distinct: bool = False) -> DataFrame:
    """Allocation rows per region (``distinct=True`` counts distinct customers)."""
    counter = F.count_distinct(KEY) if distinct else F.count(KEY)
    return nodes.groupBy("region_name").agg(counter.cast("long").alias("customer_allocated"))


def customers_by_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers_by_region(load(spark, data_dir).nodes)


CUSTOMERS_BY_REGION_SQL = """
SELECT region_name, CAST(COUNT(customer_id) AS BIGINT) AS customer_allocated
FROM node_allocations GROUP BY region_name
"""


def _exact_mean(days: Column) -> Column:
    return F.sum(days).cast("double") / F.count(days).cast("double")


def raw_tenure(nodes: DataFrame) -> DataFrame:
    """Mean allocation length over every row with an end date, sentinel rows included."""
    rows = nodes.where(F.col("end_date").isNotNull())
    return rows.agg(_exact_mean(_days()).alias("average_reallocation_days_with_error"))


def raw_tenure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_tenure(load(spark, data_dir).nodes)


RAW_TENURE_SQL = """
SELECT CAST(AVG(end_date - start_date) AS DOUBLE) AS average_reallocation_days_with_error
FROM node_allocations WHERE end_date IS NOT NULL
"""


def tenure_outliers(nodes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` longest allocations; ties go to the smaller customer, region, node and start."""
    rows = nodes.where(F.col("end_date").isNotNull()).withColumn("difference", _days().cast("int"))
    order = [F.col("difference").desc()] + [F.col(c).asc() for c in (KEY, "region_id", "node_id", "start_date")]
    return top_k(rows, order, k=k)


def tenure_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tenure_outliers(load(spark, data_dir).nodes)


TENURE_OUTLIERS_SQL = """
SELECT *, CAST(end_date - start_date AS INTEGER) AS difference FROM node_allocations
WHERE end_date IS NOT NULL
ORDER BY difference DESC, customer_id, region_id, node_id, start_date LIMIT 10
"""


def avg_tenure(nodes: DataFrame) -> DataFrame:
    """Mean days per closed allocation, rounded half up to 2 decimals (exactly)."""
    days = _days()
    return closed_allocations(nodes).agg(
        ratio_half_up(F.sum(days), F.count(days), scale=2).alias("average_reallocation_days")
    )


def avg_tenure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_tenure(load(spark, data_dir).nodes)


AVG_TENURE_SQL = f"""
SELECT {_sql_half_up("SUM(end_date - start_date)", "COUNT(*)", 2)} AS average_reallocation_days
FROM node_allocations WHERE end_date IS NOT NULL AND end_date <> DATE '9999-12-31'
"""


def tenure_percentiles(nodes: DataFrame) -> DataFrame:
    """Exact interpolated percentiles of closed allocation length per region.

    Spark's exact ``percentile`` buffers a value -> frequency map, which it combines map-side;
    its size is bounded by the number of distinct lengths, not by the number of rows.
    """
    p = F.percentile(_days(), F.array(*[F.lit(q) for q in PERCENTILES]))
    return (
        closed_allocations(nodes)
        .groupBy("region_id")
        .agg(p.alias("_p"))
        .select(
            "region_id",
            F.col("_p")[0].cast("double").alias("median"),
            F.col("_p")[1].cast("double").alias("p80"),
            F.col("_p")[2].cast("double").alias("p95"),
        )
    )


def tenure_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tenure_percentiles(load(spark, data_dir).nodes)


TENURE_PERCENTILES_SQL = """
SELECT region_id,
       CAST(QUANTILE_CONT(end_date - start_date, 0.5) AS DOUBLE) AS median,
       CAST(QUANTILE_CONT(end_date - start_date, 0.8) AS DOUBLE) AS p80,
       CAST(QUANTILE_CONT(end_date - start_date, 0.95) AS DOUBLE) AS p95
FROM node_allocations WHERE end_date IS NOT NULL AND end_date <> DATE '9999-12-31'
GROUP BY region_id
"""


def tenure_percentiles_approx(nodes: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate percentiles per region from a mergeable quantile sketch.

    Each value is an actual length whose rank is within ``n / accuracy`` of the exact rank; the
    sketch's size is bounded by ``accuracy``, whatever the number of rows.
    """
    p = F.percentile_approx(_days(), [*PERCENTILES], accuracy)
    return (
        closed_allocations(nodes)
        .groupBy("region_id")
        .agg(p.alias("_p"))
        .select(
            "region_id",
            F.col("_p")[0].cast("int").alias("median"),
            F.col("_p")[1].cast("int").alias("p80"),
            F.col("_p")[2].cast("int").alias("p95"),
        )
    )


def tenure_percentiles_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tenure_percentiles_approx(load(spark, data_dir).nodes)


# --- transaction mix ---------------------------------------------------------------------------


def type_totals(txns: DataFrame) -> DataFrame:
    """Per stored type: distinct (customer, date, amount) triples and the sum over all rows.

    The triple is counted as a struct so a NULL amount is one value, not a skipped row.
    """
    triple = F.struct(KEY, "txn_date", "txn_amount")
    return txns.groupBy("txn_type").agg(
        F.count_distinct(triple).cast("long").alias("unique_txns"),
        F.sum("txn_amount").cast("long").alias("total_amount"),
    )


def type_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_totals(load(spark, data_dir).txns)


TYPE_TOTALS_SQL = """
SELECT txn_type,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT customer_id, txn_date, txn_amount FROM account_txns i
                                   WHERE i.txn_type = o.txn_type)) AS BIGINT) AS unique_txns,
       CAST(SUM(txn_amount) AS BIGINT) AS total_amount
FROM account_txns o GROUP BY txn_type
"""


def deposit_profile(txns: DataFrame) -> DataFrame:
    """Mean deposit count (whole number) and mean of mean deposit size (2 decimals) per depositor."""
    per_customer = (
        txns.where(F.col("txn_type") == DEPOSIT)
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("n"), F.avg("txn_amount").alias("m"))
    )
    return per_customer.agg(
        ratio_half_up(F.sum("n"), F.count("n"), scale=0).alias("avg_deposits"),
        round_half_up(F.avg("m"), 2).alias("average_deposit_amount"),
    )


def deposit_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return deposit_profile(load(spark, data_dir).txns)


DEPOSIT_PROFILE_SQL = f"""
WITH c AS (
  SELECT customer_id, COUNT(*) AS n, AVG(txn_amount) AS m FROM account_txns
  WHERE txn_type = 'deposit' GROUP BY customer_id
)
SELECT {_sql_half_up("SUM(n)", "COUNT(*)", 0)} AS avg_deposits,
       CAST(ROUND(AVG(m)::DECIMAL(38, 9), 2) AS DOUBLE) AS average_deposit_amount
FROM c
"""


def _month_keys(by_year: bool) -> list[Column]:
    keys = [month_name("txn_date").alias("month_name")]
    if by_year:
        keys.insert(0, F.year("txn_date").cast("int").alias("year"))
    return keys


def monthly_type_counts(txns: DataFrame, by_year: bool = False) -> DataFrame:
    """Postings with an amount per month name (years merged), customer and stored type.

    ``by_year=True`` keeps years apart with a leading ``year`` column.
    """
    return txns.groupBy(*_month_keys(by_year), KEY, "txn_type").agg(
        F.count("txn_amount").cast("long").alias("num_of_txn")
    )


def monthly_type_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_type_counts(load(spark, data_dir).txns)


MONTHLY_TYPE_COUNTS_SQL = """
SELECT strftime(txn_date, '%B') AS month_name, customer_id, txn_type,
       CAST(COUNT(txn_amount) AS BIGINT) AS num_of_txn
FROM account_txns GROUP BY 1, 2, 3
"""


def active_customers(txns: DataFrame, by_year: bool = False) -> DataFrame:
    """Per month name: customers with 2+ deposits and a purchase or withdrawal.

    One grouping to (month, customer) with conditional counts, one to month; a month appears
    when any customer in it has two or more deposits. ``by_year=True`` keeps years apart.
    """
    amount = F.col("txn_amount")
    kind = F.col("txn_type")

    def n(t: str) -> Column:
        return F.count(F.when(kind == t, amount))

    keys = _month_keys(by_year)
    names = ["year", "month_name"] if by_year else ["month_name"]
    per_customer = txns.groupBy(*keys, KEY).agg(
        n("deposit").alias("d"), n("purchase").alias("p"), n("withdrawal").alias("w")
    )
    wanted = (F.col("d") >= 2) & ((F.col("p") >= 1) | (F.col("w") >= 1))
    return (
        per_customer.groupBy(*names)
        .agg(
            F.max("d").alias("_most_deposits"),
            F.count_if(wanted).cast("long").alias("customers_with_desired_txns"),
        )
        .where(F.col("_most_deposits") >= 2)
        .drop("_most_deposits")
    )


def active_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return active_customers(load(spark, data_dir).txns)


ACTIVE_CUSTOMERS_SQL = """
WITH c AS (
  SELECT strftime(txn_date, '%B') AS month_name, customer_id,
         COUNT(CASE WHEN txn_type = 'deposit' THEN txn_amount END) AS d,
         COUNT(CASE WHEN txn_type = 'purchase' THEN txn_amount END) AS p,
         COUNT(CASE WHEN txn_type = 'withdrawal' THEN txn_amount END) AS w
  FROM account_txns GROUP BY 1, 2
)
SELECT month_name, CAST(COUNT(CASE WHEN d >= 2 AND (p >= 1 OR w >= 1) THEN 1 END) AS BIGINT)
       AS customers_with_desired_txns
FROM c GROUP BY month_name HAVING MAX(d) >= 2
"""


# --- balances ----------------------------------------------------------------------------------


def monthly_net_flow(txns: DataFrame) -> DataFrame:
    """Net flow per customer and calendar month with a posting (0 if every amount is NULL)."""
    return txns.groupBy(KEY, month_end("txn_date").alias("end_of_month")).agg(
        _sum0(flow()).alias("monthly_activities")
    )


def monthly_net_flow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_net_flow(load(spark, data_dir).txns)



MONTHLY_NET_FLOW_SQL = f"""
SELECT customer_id, last_day(txn_date) AS end_of_month,
       CAST(COALESCE(SUM({_SQL_FLOW}), 0) AS BIGINT) AS monthly_activities
FROM account_txns GROUP BY 1, 2
"""


def month_end_balance(txns: DataFrame, fill_gaps: bool = False, until: dt.date | None = None) -> DataFrame:
    """Cumulative balance per customer at the end of each month with activity.

    The running window runs over per-(customer, month) totals, at most one row per month per
    customer, so even the busiest account is a short partition. ``fill_gaps=True`` adds the
    months without postings between a customer's first and last active month (or through the
    month of ``until``), carrying the balance forward.
    """
    monthly = monthly_net_flow(txns)
    if fill_gaps:
        span = monthly.groupBy(KEY).agg(
            F.min("end_of_month").alias("_first"),
            (F.max("end_of_month") if until is None else month_end(F.lit(until))).alias("_last"),
        )
        months = span.select(
            KEY,
            F.explode(F.sequence(F.trunc("_first", "month"), F.trunc("_last", "month"), F.expr("INTERVAL 1 MONTH")))
            .alias("_start"),
        ).select(KEY, month_end("_start").alias("end_of_month"))
        monthly = months.join(monthly, [KEY, "end_of_month"], "left").select(
            KEY, "end_of_month", F.coalesce("monthly_activities", F.lit(0)).alias("monthly_activities")
        )
    upto = Window.partitionBy(KEY).orderBy("end_of_month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        KEY, "end_of_month", F.sum("monthly_activities").over(upto).cast("long").alias("balance")
    )


def month_end_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return month_end_balance(load(spark, data_dir).txns)


MONTH_END_BALANCE_SQL = f"""
WITH m AS (
  SELECT customer_id, last_day(txn_date) AS end_of_month, COALESCE(SUM({_SQL_FLOW}), 0) AS f
  FROM account_txns GROUP BY 1, 2
)
SELECT customer_id, end_of_month,
       CAST(SUM(f) OVER (PARTITION BY customer_id ORDER BY end_of_month) AS BIGINT) AS balance
FROM m
"""


def month_end_balance_filled_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end balances with the quiet months between a customer's first and last active
    month filled in, carrying the balance forward."""
    return month_end_balance(load(spark, data_dir).txns, fill_gaps=True)


MONTH_END_BALANCE_FILLED_SQL = f"""
WITH m AS (
  SELECT customer_id, last_day(txn_date) AS end_of_month, COALESCE(SUM({_SQL_FLOW}), 0) AS f
  FROM account_txns GROUP BY 1, 2
), span AS (
  SELECT customer_id, MIN(end_of_month) AS lo, MAX(end_of_month) AS hi FROM m GROUP BY customer_id
), months AS (
  SELECT customer_id, CAST(last_day(CAST(s AS DATE)) AS DATE) AS end_of_month
  FROM span, LATERAL unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH)) AS t(s)
), filled AS (
  SELECT months.customer_id, months.end_of_month, COALESCE(m.f, 0) AS f
  FROM months LEFT JOIN m USING (customer_id, end_of_month)
)
SELECT customer_id, end_of_month,
       CAST(SUM(f) OVER (PARTITION BY customer_id ORDER BY end_of_month) AS BIGINT) AS balance
FROM filled
"""


def closing_balance(txns: DataFrame) -> DataFrame:
    """Per customer: the month end of the latest posting and the sum of all flow."""
    return txns.groupBy(KEY).agg(
        month_end(F.max("txn_date")).alias("ending_date"),
        _sum0(flow()).alias("ending_balance"),
    )


def closing_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return closing_balance(load(spark, data_dir).txns)


CLOSING_BALANCE_SQL = f"""
SELECT customer_id, last_day(MAX(txn_date)) AS ending_date,
       CAST(COALESCE(SUM({_SQL_FLOW}), 0) AS BIGINT) AS ending_balance
FROM account_txns GROUP BY customer_id
"""


def opening_balance(txns: DataFrame) -> DataFrame:
    """Each depositor's first deposit by date, ties to the smaller ``txn_id``.

    A grouped ``min`` over ``struct(date, id, amount)``: combined map-side, no window sort.
    """
    first = F.min(F.struct("txn_date", "txn_id", "txn_amount"))
    return (
        txns.where(F.col("txn_type") == DEPOSIT)
        .groupBy(KEY)
        .agg(first.alias("_first"))
        .select(
            KEY,
            F.col("_first.txn_date").alias("opening_date"),
            F.col("_first.txn_amount").cast("long").alias("opening_balance"),
        )
    )


def opening_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return opening_balance(load(spark, data_dir).txns)


OPENING_BALANCE_SQL = """
SELECT customer_id, txn_date AS opening_date, CAST(txn_amount AS BIGINT) AS opening_balance
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY txn_date, txn_id) AS rn
  FROM account_txns WHERE txn_type = 'deposit'
) WHERE rn = 1
"""


def growth_share(txns: DataFrame, measure: str = "of_opening") -> DataFrame:
    """Percent of depositors whose closing balance exceeds 5% of their opening deposit.

    ``measure='growth'`` tests growth instead: closing minus opening above 5% of opening.
    The ratio is rounded exactly, half up, to 2 decimals; NULL or zero openings never qualify.
    Opening deposit (as ``opening_balance``) and closing balance (as ``closing_balance``) come
    from one aggregate per customer, so the postings are read and shuffled once.
    """
    deposit = F.when(F.col("txn_type") == DEPOSIT, F.struct("txn_date", "txn_id", "txn_amount"))
    both = (
        txns.groupBy(KEY)
        .agg(F.min(deposit).alias("_first"), _sum0(flow()).alias("ending_balance"))
        .where(F.col("_first").isNotNull())
    )
    end = F.col("ending_balance")
    start = F.col("_first.txn_amount").cast("long")
    top = end - start if measure == "growth" else end
    ratio = ratio_half_up(top, start, scale=2, factor=100)
    qualifies = F.coalesce((start != 0) & (ratio > F.lit(GROWTH_PERCENT)), F.lit(False))
    return both.agg(
        (F.try_divide(F.count_if(qualifies).cast("double"), F.count(F.lit(1)).cast("double")) * 100.0).alias(
            "percent_of_customers"
        )
    )


def growth_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth_share(load(spark, data_dir).txns)


GROWTH_SHARE_SQL = f"""
WITH o AS (
  SELECT customer_id, txn_amount AS ob FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY txn_date, txn_id) AS rn
    FROM account_txns WHERE txn_type = 'deposit') WHERE rn = 1
), c AS (
  SELECT customer_id, COALESCE(SUM({_SQL_FLOW}), 0) AS eb FROM account_txns GROUP BY customer_id
)
SELECT CAST(COUNT(CASE WHEN (ob > 0 AND eb * 100000 >= 5005 * ob) OR (ob < 0 AND eb * 100000 <= 5005 * ob)
                       THEN 1 END) AS DOUBLE) / COUNT(*) * 100 AS percent_of_customers
FROM o LEFT JOIN c USING (customer_id)
"""


def running_balance(txns: DataFrame) -> DataFrame:
    """Balance after each posting, per customer, in (date, txn_id) order.

    Uses the chunked prefix sum: no task holds more than one chunk of one customer's day.
    """
    flows = txns.select("txn_id", KEY, "txn_date", flow().alias("flow"))
    summed = running_sum(flows, KEY, "txn_date", "txn_id", "flow", out="cum_sum")
    return summed.select("txn_id", KEY, "txn_date", F.col("cum_sum").cast("long"))


def running_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_balance(load(spark, data_dir).txns)


RUNNING_BALANCE_SQL = f"""
SELECT txn_id, customer_id, txn_date,
       CAST(SUM(COALESCE({_SQL_FLOW}, 0)) OVER (PARTITION BY customer_id ORDER BY txn_date, txn_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum_sum
FROM account_txns
"""


def balance_stats(txns: DataFrame) -> DataFrame:
    """Minimum, mean (2 decimals, exact half up) and maximum running balance per customer."""
    running = running_balance(txns)
    return running.groupBy(KEY).agg(
        F.min("cum_sum").alias("minimum"),
        ratio_half_up(F.sum(F.col("cum_sum").cast("decimal(38,0)")), F.count("cum_sum"), scale=2).alias("average"),
        F.max("cum_sum").alias("maximum"),
    )


def balance_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return balance_stats(load(spark, data_dir).txns)


BALANCE_STATS_SQL = f"""
WITH r AS (
  SELECT customer_id, SUM(COALESCE({_SQL_FLOW}, 0)) OVER (PARTITION BY customer_id ORDER BY txn_date, txn_id
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_sum
  FROM account_txns
)
SELECT customer_id, CAST(MIN(cum_sum) AS BIGINT) AS minimum,
       {_sql_half_up("SUM(cum_sum)", "COUNT(*)", 2)} AS average,
       CAST(MAX(cum_sum) AS BIGINT) AS maximum
FROM r GROUP BY customer_id
"""


# --- bank-wide data allocation -----------------------------------------------------------------


def _monthly_totals(txns: DataFrame) -> DataFrame:
    return txns.groupBy(F.trunc("txn_date", "month").alias("month_start")).agg(_sum0(flow()).alias("total"))


def alloc_prior_month(txns: DataFrame) -> DataFrame:
    """Each active month gets the bank-wide net flow of the previous active month.

    The window runs over one row per calendar month, never over postings.
    """
    monthly = _monthly_totals(txns)
    prev = F.lag("total").over(Window.orderBy("month_start"))
    return monthly.select(month_name("month_start").alias("month"), prev.cast("long").alias("data_allocated"))


def alloc_prior_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return alloc_prior_month(load(spark, data_dir).txns)


ALLOC_PRIOR_MONTH_SQL = f"""
WITH m AS (
  SELECT date_trunc('month', txn_date) AS ms, COALESCE(SUM({_SQL_FLOW}), 0) AS total
  FROM account_txns GROUP BY 1
)
SELECT strftime(ms, '%B') AS month, CAST(LAG(total) OVER (ORDER BY ms) AS BIGINT) AS data_allocated FROM m
"""


def alloc_trailing(txns: DataFrame, anchors=TRAILING_ANCHORS, days: int = TRAILING_DAYS) -> DataFrame:
    """Bank-wide net flow in the ``days`` days before each anchor month start.

    Postings are first reduced to daily totals; each day then feeds the few anchors whose span
    holds it, an equi-grouping instead of a range join.
    """
    daily = txns.groupBy("txn_date").agg(F.sum(flow()).alias("flow"))
    trailing = trailing_total(daily, "txn_date", "flow", list(anchors), days)
    return trailing.select(
        F.month("anchor").cast("int").alias("month_num"),
        month_name("anchor").alias("month"),
        F.col("total").cast("long").alias("data_allocation"),
    )


def alloc_trailing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return alloc_trailing(load(spark, data_dir).txns)


ALLOC_TRAILING_SQL = f"""
WITH a(m) AS (VALUES (DATE '2020-02-01'), (DATE '2020-03-01'), (DATE '2020-04-01'), (DATE '2020-05-01'))
SELECT CAST(month(a.m) AS INTEGER) AS month_num, strftime(a.m, '%B') AS month,
       CAST((SELECT SUM({_SQL_FLOW}) FROM account_txns t
             WHERE t.txn_date >= a.m - INTERVAL 30 DAY AND t.txn_date < a.m) AS BIGINT) AS data_allocation
FROM a
"""


def month_end_holdings(txns: DataFrame) -> DataFrame:
    """Per month: the money customers hold at its end, ``month_start, held``.

    A customer's balance carries through months without postings, from their first active month
    to the bank's last active month; a negative balance holds nothing. Postings reduce to
    per-(customer, month) totals first, so the fill and the running window see one row per
    customer and month however busy the account is; the bank's last month is a scalar subquery,
    not a join.
    """
    month = F.trunc("txn_date", "month")
    monthly = txns.groupBy(KEY, month.alias("month_start")).agg(_sum0(flow()).alias("_flow"))
    bank_last = monthly.select(F.max("month_start")).scalar()
    months = monthly.groupBy(KEY).agg(F.min("month_start").alias("_first")).select(
        KEY, F.explode(F.sequence("_first", bank_last, F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    )
    filled = months.join(monthly, [KEY, "month_start"], "left")
    upto = Window.partitionBy(KEY).orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    balances = filled.select("month_start", F.sum(F.coalesce("_flow", F.lit(0))).over(upto).alias("balance"))
    return balances.groupBy("month_start").agg(F.sum(F.greatest("balance", F.lit(0))).alias("held"))


def alloc_prior_balance(txns: DataFrame) -> DataFrame:
    """Each month's data allocation from the money customers held at the end of the previous
    month (see ``month_end_holdings``); the first month has no previous month and gets NULL.
    The window runs over one row per month."""
    prev = F.lag("held").over(Window.orderBy("month_start"))
    return month_end_holdings(txns).select(
        "month_start", month_name("month_start").alias("month"), prev.cast("long").alias("data_allocated")
    )


def alloc_prior_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return alloc_prior_balance(load(spark, data_dir).txns)


_SQL_HOLDINGS = f"""
WITH m AS (
  SELECT customer_id, CAST(date_trunc('month', txn_date) AS DATE) AS month_start,
         COALESCE(SUM({_SQL_FLOW}), 0) AS f
  FROM account_txns GROUP BY 1, 2
), firsts AS (
  SELECT customer_id, MIN(month_start) AS lo FROM m GROUP BY 1
), months AS (
  SELECT customer_id, CAST(s AS DATE) AS month_start
  FROM firsts, LATERAL unnest(generate_series(lo, (SELECT MAX(month_start) FROM m), INTERVAL 1 MONTH)) AS t(s)
), bal AS (
  SELECT months.month_start,
         SUM(COALESCE(m.f, 0)) OVER (PARTITION BY months.customer_id ORDER BY months.month_start) AS b
  FROM months LEFT JOIN m USING (customer_id, month_start)
), held AS (
  SELECT month_start, SUM(GREATEST(b, 0)) AS h FROM bal GROUP BY 1
)
"""

ALLOC_PRIOR_BALANCE_SQL = (
    _SQL_HOLDINGS
    + """SELECT month_start, strftime(month_start, '%B') AS month,
       CAST(LAG(h) OVER (ORDER BY month_start) AS BIGINT) AS data_allocated
FROM held
"""
)

def alloc_realtime_balance(txns: DataFrame) -> DataFrame:
    """Each month's data allocation kept equal to the money customers hold, read at the month's
    end (see ``month_end_holdings``): the balance reading of the real-time option."""
    return month_end_holdings(txns).select(
        "month_start", month_name("month_start").alias("month"), F.col("held").cast("long").alias("data_allocated")
    )


def alloc_realtime_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return alloc_realtime_balance(load(spark, data_dir).txns)


ALLOC_REALTIME_BALANCE_SQL = (
    _SQL_HOLDINGS
    + """SELECT month_start, strftime(month_start, '%B') AS month, CAST(h AS BIGINT) AS data_allocated
FROM held
"""
)


def alloc_trailing_balance(
    txns: DataFrame, anchors=TRAILING_ANCHORS, days: int = TRAILING_DAYS
) -> DataFrame:
    """For each anchor month start m: the sum over customers of their mean end-of-day balance
    over the ``days`` days before m, a negative mean counting as nothing; 2 decimals.

    The mean needs no per-day fill: a day's flow f at day d < m is in the balance of the
    ``m - d`` window days from d on (all ``days`` of them if d is before the window), so the mean
    is ``sum(f * min(m - d, days)) / days``. Postings reduce to per-(customer, day) totals, each
    of which feeds the listed anchors after it, and then to one row per customer and anchor.
    """
    daily = txns.groupBy(KEY, "txn_date").agg(_sum0(flow()).alias("_flow"))
    spread = daily.select(
        KEY, "txn_date", "_flow", F.explode(F.array(*[F.lit(a) for a in anchors])).alias("anchor")
    ).where(F.col("txn_date") < F.col("anchor"))
    weight = F.least(F.datediff("anchor", "txn_date"), F.lit(days))
    weighted = spread.groupBy(KEY, "anchor").agg(F.sum(F.col("_flow") * weight).alias("_w"))
    held = weighted.groupBy("anchor").agg(F.sum(F.greatest("_w", F.lit(0))).alias("_held"))
    anchor_df = txns.sparkSession.createDataFrame([(a,) for a in anchors], "anchor date")
    return anchor_df.join(held, "anchor", "left").select(
        F.month("anchor").cast("int").alias("month_num"),
        month_name("anchor").alias("month"),
        ratio_half_up(F.coalesce("_held", F.lit(0)), F.lit(days), scale=2).alias("data_allocation"),
    )


def alloc_trailing_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return alloc_trailing_balance(load(spark, data_dir).txns)


ALLOC_TRAILING_BALANCE_SQL = f"""
WITH a(m) AS (VALUES (DATE '2020-02-01'), (DATE '2020-03-01'), (DATE '2020-04-01'), (DATE '2020-05-01')),
d AS (
  SELECT customer_id, txn_date, COALESCE(SUM({_SQL_FLOW}), 0) AS f FROM account_txns GROUP BY 1, 2
), days AS (
  SELECT a.m, d.customer_id, CAST(a.m - INTERVAL (k) DAY AS DATE) AS day
  FROM a, (SELECT DISTINCT customer_id FROM d) d, range(1, 31) AS r(k)
), eod AS (
  SELECT days.m, days.customer_id, days.day,
         (SELECT COALESCE(SUM(f), 0) FROM d WHERE d.customer_id = days.customer_id AND d.txn_date <= days.day) AS bal
  FROM days
), mean AS (
  SELECT m, customer_id, SUM(bal) AS total FROM eod GROUP BY 1, 2
)
SELECT CAST(month(a.m) AS INTEGER) AS month_num, strftime(a.m, '%B') AS month,
       {_sql_half_up("COALESCE(SUM(GREATEST(mean.total, 0)), 0)", "30", 2)} AS data_allocation
FROM a LEFT JOIN mean ON mean.m = a.m GROUP BY a.m
"""


def alloc_realtime(txns: DataFrame, months=REALTIME_MONTHS, by_year: bool = False) -> DataFrame:
    """Bank-wide cumulative net flow at the end of each listed month number.

    Months merge across years (the flow of every January is one month); ``by_year=True`` keeps
    calendar months apart, accumulates them in calendar order and adds a ``year`` column. The
    running window runs over one row per month.
    """
    keys = [F.month("txn_date").cast("int").alias("month_num")]
    leading = []
    if by_year:
        keys.insert(0, F.year("txn_date").cast("int").alias("year"))
        leading = ["year"]
    monthly = txns.groupBy(*keys).agg(_sum0(flow()).alias("total"))
    upto = Window.orderBy(*leading, "month_num").rowsBetween(Window.unboundedPreceding, 0)
    return (
        monthly.select(
            *leading,
            "month_num",
            F.sum("total").over(upto).cast("long").alias("real_time_balance"),
        )
        .where(F.col("month_num").isin(*months))
        .select(
            *leading,
            "month_num",
            month_name(F.make_date(F.lit(2000), F.col("month_num"), F.lit(1))).alias("month_name"),
            "real_time_balance",
        )
    )


def alloc_realtime_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return alloc_realtime(load(spark, data_dir).txns)


ALLOC_REALTIME_SQL = f"""
WITH m AS (
  SELECT month(txn_date) AS mn, COALESCE(SUM({_SQL_FLOW}), 0) AS total FROM account_txns GROUP BY 1
), r AS (
  SELECT mn, SUM(total) OVER (ORDER BY mn) AS bal FROM m
)
SELECT CAST(mn AS INTEGER) AS month_num, strftime(make_date(2000, mn, 1), '%B') AS month_name,
       CAST(bal AS BIGINT) AS real_time_balance
FROM r WHERE mn BETWEEN 1 AND 4
"""


def alloc_interest(txns: DataFrame, by_year: bool = False) -> DataFrame:
    """Month's bank-wide net flow plus simple interest on the positive month-to-date flow.

    Each day with postings earns ``round(max(mtd, 0) * 6 / 36500)``, computed on whole numbers
    and rounded half up. Postings reduce to daily totals first; the month-to-date window runs
    over at most 31 rows per month. Months merge across years unless ``by_year=True``.
    """
    daily = txns.groupBy("txn_date").agg(_sum0(flow()).alias("flow"))
    month = F.trunc("txn_date", "month")
    mtd = F.sum("flow").over(Window.partitionBy(month).orderBy("txn_date").rowsBetween(Window.unboundedPreceding, 0))
    earning = F.greatest(F.col("mtd"), F.lit(0))
    interest = ratio_half_up(earning * F.lit(INTEREST_PERCENT), F.lit(100 * DAYS_PER_YEAR), scale=0)
    days = daily.withColumn("mtd", mtd).withColumn("interest", interest.cast("long"))
    keys = [F.month("txn_date").cast("int").alias("month")]
    leading = []
    if by_year:
        keys.insert(0, F.year("txn_date").cast("int").alias("year"))
        leading = ["year"]
    return (
        days.groupBy(*keys)
        .agg(
            (F.sum("flow") + F.sum("interest")).cast("long").alias("monthly_data_allocation_including_interest")
        )
        .select(
            *leading,
            "month",
            month_name(F.make_date(F.lit(2000), F.col("month"), F.lit(1))).alias("month_name"),
            "monthly_data_allocation_including_interest",
        )
    )


def alloc_interest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return alloc_interest(load(spark, data_dir).txns)


ALLOC_INTEREST_SQL = f"""
WITH d AS (
  SELECT txn_date, COALESCE(SUM({_SQL_FLOW}), 0) AS flow FROM account_txns GROUP BY txn_date
), m AS (
  SELECT txn_date, flow,
         SUM(flow) OVER (PARTITION BY date_trunc('month', txn_date) ORDER BY txn_date) AS mtd
  FROM d
), i AS (
  SELECT txn_date, flow, (GREATEST(mtd, 0) * 6 * 2 + 36500) // (2 * 36500) AS interest FROM m
)
SELECT CAST(month(txn_date) AS INTEGER) AS month, strftime(make_date(2000, month(txn_date), 1), '%B') AS month_name,
       CAST(SUM(flow) + SUM(interest) AS BIGINT) AS monthly_data_allocation_including_interest
FROM i GROUP BY 1, 2
"""


def node_storage(t: LedgerTables) -> DataFrame:
    """Customers and the data they require at each node, at the end of every month.

    The months run from the first to the last transaction, quiet ones included. A customer's data is
    their balance, or nothing if that is negative; their node is that of the latest allocation begun
    by then (on one day the highest region and node). Customers with transactions but no allocation
    yet are in a row without a node.
    """
    month = month_end("day").alias("month_end")
    flows = t.txns.groupBy(KEY, month_end("txn_date").alias("month_end")).agg(_sum0(flow()).alias("flow"))
    place = F.max(F.struct("start_date", "region_id", "node_id")).alias("place")
    moves = t.nodes.groupBy(KEY, month_end("start_date").alias("month_end")).agg(place)
    first, last = (t.txns.agg(f("txn_date")).scalar() for f in (F.min, F.max))
    starts = F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH"))
    customers = flows.select(KEY).union(moves.select(KEY)).distinct()
    grid = customers.select(KEY, F.explode(starts).alias("day")).select(KEY, month, F.lit(True).alias("due"))
    changes = flows.join(moves, [KEY, "month_end"], "full").join(grid, [KEY, "month_end"], "full")
    so_far = Window.partitionBy(KEY).orderBy("month_end").rowsBetween(Window.unboundedPreceding, 0)
    states = changes.select(
        "month_end",
        "due",
        F.last("place", ignorenulls=True).over(so_far).alias("place"),
        F.coalesce(F.sum("flow").over(so_far), F.lit(0)).alias("balance"),
        F.max(F.col("flow").isNotNull()).over(Window.partitionBy(KEY)).alias("has_txns"),
    ).where(F.col("due") & (F.col("place").isNotNull() | F.col("has_txns")))
    return states.groupBy("month_end", F.col("place.region_id"), F.col("place.node_id")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum(F.greatest("balance", F.lit(0))).cast("long").alias("data_required")
    )


def node_storage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return node_storage(load(spark, data_dir))


NODE_STORAGE_SQL = f"""
WITH b AS (SELECT date_trunc('month', MIN(txn_date)) AS lo, date_trunc('month', MAX(txn_date)) AS hi FROM account_txns),
d AS (SELECT last_day(CAST(g AS DATE)) AS month_end FROM b, LATERAL unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS t(g)),
c AS (SELECT customer_id FROM account_txns UNION SELECT customer_id FROM node_allocations),
f AS (SELECT c.customer_id, d.month_end, COALESCE(SUM({_SQL_FLOW}), 0) AS balance
      FROM c CROSS JOIN d LEFT JOIN account_txns x ON x.customer_id = c.customer_id AND x.txn_date <= d.month_end GROUP BY 1, 2),
p AS (SELECT * FROM (
        SELECT n.customer_id, d.month_end, n.region_id, n.node_id,
               ROW_NUMBER() OVER (PARTITION BY n.customer_id, d.month_end
                                  ORDER BY n.start_date DESC, n.region_id DESC, n.node_id DESC) AS rn
        FROM node_allocations n JOIN d ON n.start_date <= d.month_end) WHERE rn = 1)
SELECT f.month_end, p.region_id, p.node_id, COUNT(*) AS customers,
       CAST(SUM(CASE WHEN f.balance > 0 THEN f.balance ELSE 0 END) AS BIGINT) AS data_required
FROM f LEFT JOIN p ON p.customer_id = f.customer_id AND p.month_end = f.month_end
WHERE p.customer_id IS NOT NULL OR f.customer_id IN (SELECT customer_id FROM account_txns)
GROUP BY 1, 2, 3
"""
