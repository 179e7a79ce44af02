"""Streaming subscription service: plan journeys, trials, churn, snapshots and upgrades.

Input: ``plan_events`` (one row each time a customer starts a plan; about 0.4% loaded twice;
file in date order, not customer order).

Plan shape: questions about a customer's sequence of plans (what follows the trial, how long
until the annual plan, downgrades) need the customer's events together. ``distinct_events``
first removes repeated loads with a grouped distinct over (customer, plan, date), which Spark
combines map-side and shuffles by all three columns, so even a customer holding a large share
of the raw rows is spread over many tasks. After that, a customer has at most one event per plan
and day, and the successor and first-event windows partitioned by customer run over those few
rows. Counts, snapshots and shares are plain aggregates combined map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import month_name, ratio_half_up
from tillroll.operators import share_of_total, state_as_of, top_k, with_successor
from tillroll.sources import read_table, replace_with_quarantine

KEY = "customer_id"
# Plan names by plan_id.
PLAN_NAMES = {0: "trial", 1: "basic monthly", 2: "pro monthly", 3: "pro annual", 4: "churn"}
TRIAL, BASIC_MONTHLY, PRO_MONTHLY, PRO_ANNUAL, CHURN = 0, 1, 2, 3, 4
# Customers whose journeys the onboarding review reads.
SAMPLE_CUSTOMERS = (1, 2, 11, 13, 15, 16, 18, 19)
# Events on or after this date are "after 2020".
NEXT_YEAR = dt.date(2021, 1, 1)
# Snapshot date (inclusive) and the strict "within 2020" cut-off of the upgrade reports.
AS_OF = dt.date(2020, 12, 31)
YEAR_CUTOFF = dt.date(2020, 12, 31)
BUCKET_DAYS = 30
MAX_BUCKET = 12
# Relative standard deviation of the approximate distinct count.
APPROX_RSD = 0.01
ORDER = ("start_date", "plan_id")


def load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``plan_events`` with its declared schema."""
    return read_table(spark, data_dir, "plan_events")


def plan_name(c: Column | str = "plan_id") -> Column:
    """The plan's name by id; NULL for an unknown id."""
    col = F.col(c) if isinstance(c, str) else c
    parts = []
    for pid, name in PLAN_NAMES.items():
        parts += [F.lit(pid), F.lit(name)]
    return F.element_at(F.create_map(*parts), col)


def known_plan() -> Column:
    return F.col("plan_id").isin(*PLAN_NAMES)


def distinct_events(events: DataFrame) -> DataFrame:
    """Events with repeated loads removed (combined map-side before the shuffle)."""
    return events.select(KEY, "plan_id", "start_date").distinct()


def with_next_plan(events: DataFrame) -> DataFrame:
    """Distinct events plus ``next_plan``: the plan of the customer's next event by (date, plan)."""
    return with_successor(distinct_events(events), KEY, list(ORDER), "plan_id", out="next_plan")


# --- cleaning and previews ---------------------------------------------------------------------


def clean_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store distinct events with known plans and their names; unknown plans go to quarantine."""
    events = distinct_events(load(spark, data_dir)).withColumn("plan_name", plan_name())
    reason = F.when(~known_plan(), F.lit("unknown_plan"))
    valid, _ = replace_with_quarantine(events, "subs_clean_events", reason, data_dir)
    return valid


def clean_events(events: DataFrame) -> DataFrame:
    """Distinct events with a known plan, named."""
    return distinct_events(events).where(known_plan()).withColumn("plan_name", plan_name())


_SQL_PLANS = "(VALUES " + ", ".join(f"({k}, '{v}')" for k, v in PLAN_NAMES.items()) + ") AS p(plan_id, plan_name)"

CLEAN_EVENTS_SQL = f"""
SELECT DISTINCT e.customer_id, CAST(e.plan_id AS INTEGER) AS plan_id, e.start_date, p.plan_name
FROM plan_events e JOIN {_SQL_PLANS} ON e.plan_id = p.plan_id
"""


def scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the events (schema checked), register the view and preview the first 20 rows."""
    events = load(spark, data_dir)
    events.createOrReplaceTempView("plan_events")
    return top_k(events, [F.col(c).asc() for c in (KEY, "plan_id", "start_date")], k=20)


SCAN_SQL = "SELECT * FROM plan_events ORDER BY customer_id, plan_id, start_date LIMIT 20"


def journey(events: DataFrame, customers=SAMPLE_CUSTOMERS) -> DataFrame:
    """Every event of the listed customers with its plan name, repeats kept, in date order."""
    return (
        events.where(F.col(KEY).isin(*customers) & known_plan())
        .select(KEY, "plan_id", "start_date", plan_name().alias("plan_name"))
        .orderBy(KEY, "start_date", "plan_id")
    )


def journey_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return journey(load(spark, data_dir))


JOURNEY_SQL = f"""
SELECT e.customer_id, CAST(e.plan_id AS INTEGER) AS plan_id, e.start_date, p.plan_name
FROM plan_events e JOIN {_SQL_PLANS} ON e.plan_id = p.plan_id
WHERE e.customer_id IN ({", ".join(map(str, SAMPLE_CUSTOMERS))})
"""


# --- counts ------------------------------------------------------------------------------------


def customer_count(events: DataFrame) -> DataFrame:
    """Distinct customers ever seen."""
    return events.agg(F.count_distinct(KEY).cast("long").alias("total_customers"))


def customer_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_count(load(spark, data_dir))


CUSTOMER_COUNT_SQL = "SELECT CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS total_customers FROM plan_events"


def customer_count_approx(events: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Estimated distinct customers from a HyperLogLog++ sketch: fixed memory per task, merged
    across tasks, for logs too large to deduplicate exactly."""
    estimate = F.approx_count_distinct(KEY, rsd=rsd)
    return events.agg(estimate.cast("double").alias("total_customers_estimate"))


def customer_count_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_count_approx(load(spark, data_dir))


def monthly_trials(events: DataFrame, by_year: bool = False) -> DataFrame:
    """Trial starts per month of the year, years merged, repeats counted.

    ``by_year=True`` keeps years apart with a leading ``year`` column.
    """
    keys = [F.month("start_date").cast("int").alias("month")]
    leading = []
    if by_year:
        keys.insert(0, F.year("start_date").cast("int").alias("year"))
        leading = ["year"]
    return (
        events.where(F.col("plan_id") == TRIAL)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).cast("long").alias("num_of_trials"))
        .select(
            *leading,
            "month",
            month_name(F.make_date(F.lit(2000), F.col("month"), F.lit(1))).alias("month_name"),
            "num_of_trials",
        )
    )


def monthly_trials_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_trials(load(spark, data_dir))


MONTHLY_TRIALS_SQL = """
SELECT CAST(month(start_date) AS INTEGER) AS month, strftime(make_date(2000, month(start_date), 1), '%B') AS month_name,
       CAST(COUNT(*) AS BIGINT) AS num_of_trials
FROM plan_events WHERE plan_id = 0 GROUP BY 1, 2
"""


def events_after_year(events: DataFrame, since: dt.date = NEXT_YEAR) -> DataFrame:
    """Plan starts on or after ``since`` per known plan, repeats counted."""
    return (
        events.where((F.col("start_date") >= F.lit(since)) & known_plan())
        .groupBy("plan_id")
        .agg(F.count(F.lit(1)).cast("long").alias("count_of_events"))
        .select(plan_name().alias("plan_name"), "count_of_events")
    )


def events_after_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return events_after_year(load(spark, data_dir))


EVENTS_AFTER_YEAR_SQL = f"""
SELECT p.plan_name, CAST(COUNT(*) AS BIGINT) AS count_of_events
FROM plan_events e JOIN {_SQL_PLANS} ON e.plan_id = p.plan_id
WHERE e.start_date >= DATE '2021-01-01' GROUP BY p.plan_name
"""


def churn_rate(events: DataFrame) -> DataFrame:
    """All customers and the percent who ever churned, rounded half up to 1 decimal."""
    per_customer = events.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.max(F.col("plan_id") == CHURN).alias("churned"))
    churned, total = F.count_if("churned"), F.count(F.lit(1))
    return per_customer.agg(
        total.cast("long").alias("customer_count"),
        ratio_half_up(churned, total, scale=1, factor=100).alias("percentage_of_churned_customer"),
    )


def churn_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_rate(load(spark, data_dir))


def _sql_half_up(num: str, den: str, scale: int, factor: int = 1) -> str:
    unit = 10**scale
    return f"CAST((2 * {factor * unit} * ({num}) + ({den})) // (2 * ({den})) AS DOUBLE) / {unit}"


CHURN_RATE_SQL = f"""
WITH c AS (
  SELECT COUNT(DISTINCT customer_id) AS total,
         COUNT(DISTINCT CASE WHEN plan_id = 4 THEN customer_id END) AS churned
  FROM plan_events
)
SELECT CAST(total AS BIGINT) AS customer_count,
       {_sql_half_up("churned", "total", 1, 100)} AS percentage_of_churned_customer
FROM c
"""


# --- transitions -------------------------------------------------------------------------------


def trial_churn(events: DataFrame, as_percent: bool = False) -> DataFrame:
    """Customers whose trial is followed directly by churn.

    The second column is the ceiling of churned / all customers (0 or 1) by default;
    ``as_percent=True`` gives the whole percent, rounded half up, instead.
    """
    nexts = with_next_plan(events)
    churned_now = (F.col("plan_id") == TRIAL) & (F.col("next_plan") == CHURN)
    per_customer = nexts.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.max(churned_now).alias("churned_now"))
    counts = per_customer.agg(F.count_if("churned_now").alias("churned"), F.count(F.lit(1)).alias("total"))
    if as_percent:
        share = ratio_half_up("churned", "total", scale=0, factor=100).cast("long")
    else:
        share = F.ceil(F.try_divide(F.col("churned").cast("double"), F.col("total").cast("double"))).cast("long")
    return counts.select(
        F.col("churned").cast("long").alias("customers_churned"),
        share.alias("percent_of_customer_straight_after_trial"),
    )


def trial_churn_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trial_churn(load(spark, data_dir))


_SQL_NEXT = """
WITH d AS (SELECT DISTINCT customer_id, plan_id, start_date FROM plan_events {where}),
n AS (
  SELECT *, LEAD(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS next_plan FROM d
)
"""

TRIAL_CHURN_SQL = _SQL_NEXT.format(where="") + """
SELECT CAST(COUNT(DISTINCT CASE WHEN plan_id = 0 AND next_plan = 4 THEN customer_id END) AS BIGINT) AS customers_churned,
       CAST(CEIL(COUNT(DISTINCT CASE WHEN plan_id = 0 AND next_plan = 4 THEN customer_id END)
            / COUNT(DISTINCT customer_id)) AS BIGINT) AS percent_of_customer_straight_after_trial
FROM n
"""


def post_trial_mix(events: DataFrame, include_churn: bool = False) -> DataFrame:
    """Plans that follow a trial, counted per plan with their share (2 decimals, half up).

    Churn right after the trial is left out of rows and total unless ``include_churn``.
    """
    nexts = with_next_plan(events).where((F.col("plan_id") == TRIAL) & F.col("next_plan").isNotNull())
    if not include_churn:
        nexts = nexts.where(F.col("next_plan") != CHURN)
    counts = nexts.groupBy(F.col("next_plan").cast("int").alias("next_plan")).agg(
        F.count(F.lit(1)).cast("long").alias("plan_count")
    )
    shared = share_of_total(counts, "plan_count", out="percent_of_plans", scale=2)
    return shared.select("next_plan", plan_name("next_plan").alias("plan_name"), "plan_count", "percent_of_plans")


def post_trial_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return post_trial_mix(load(spark, data_dir))


POST_TRIAL_MIX_SQL = _SQL_NEXT.format(where="") + f""",
c AS (
  SELECT next_plan, COUNT(*) AS plan_count FROM n
  WHERE plan_id = 0 AND next_plan IS NOT NULL AND next_plan <> 4 GROUP BY next_plan
)
SELECT CAST(c.next_plan AS INTEGER) AS next_plan, p.plan_name, CAST(plan_count AS BIGINT) AS plan_count,
       {_sql_half_up("plan_count", "SUM(plan_count) OVER ()", 2, 100)} AS percent_of_plans
FROM c LEFT JOIN {_SQL_PLANS} ON c.next_plan = p.plan_id
"""


def plan_snapshot(events: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Customers per current plan as of ``as_of`` (inclusive), with shares to 2 decimals.

    The current plan is the latest event on or before the date, higher plan on equal dates;
    found with a grouped ``max`` over (date, plan), combined map-side.
    """
    current = state_as_of(events, KEY, "start_date", "plan_id", as_of, out="customer_current_plan")
    counts = current.groupBy(F.col("customer_current_plan").cast("int").alias("customer_current_plan")).agg(
        F.count(F.lit(1)).cast("long").alias("customer_count")
    )
    shared = share_of_total(counts, "customer_count", out="percentage_of_plans", scale=2)
    return shared.select(
        "customer_current_plan",
        plan_name("customer_current_plan").alias("plan_name"),
        "customer_count",
        "percentage_of_plans",
    )


def plan_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan_snapshot(load(spark, data_dir))


PLAN_SNAPSHOT_SQL = f"""
WITH l AS (
  SELECT customer_id, arg_max(plan_id, (start_date, plan_id)) AS cur
  FROM plan_events WHERE start_date <= DATE '2020-12-31' GROUP BY customer_id
), c AS (SELECT cur, COUNT(*) AS n FROM l GROUP BY cur)
SELECT CAST(cur AS INTEGER) AS customer_current_plan, p.plan_name, CAST(n AS BIGINT) AS customer_count,
       {_sql_half_up("n", "SUM(n) OVER ()", 2, 100)} AS percentage_of_plans
FROM c LEFT JOIN {_SQL_PLANS} ON c.cur = p.plan_id
"""


def downgrades(events: DataFrame, before: dt.date = YEAR_CUTOFF) -> DataFrame:
    """Pro monthly events followed directly by basic monthly, among events before ``before``.

    Events are filtered first, then ordered; events are counted, not customers.
    """
    kept = events.where(F.col("start_date") < F.lit(before))
    nexts = with_next_plan(kept)
    hit = (F.col("plan_id") == PRO_MONTHLY) & (F.col("next_plan") == BASIC_MONTHLY)
    return nexts.agg(F.count_if(hit).cast("long").alias("customers_downgraded_from_pro_monthly_to_basic"))


def downgrades_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return downgrades(load(spark, data_dir))


DOWNGRADES_SQL = _SQL_NEXT.format(where="WHERE start_date < DATE '2020-12-31'") + """
SELECT CAST(COUNT(CASE WHEN plan_id = 2 AND next_plan = 1 THEN 1 END) AS BIGINT)
       AS customers_downgraded_from_pro_monthly_to_basic
FROM n
"""


def plan_transitions(events: DataFrame) -> DataFrame:
    """How often each plan is followed directly by each other plan, over all customers.

    Repeated loads count once; a customer's events are ordered by (date, plan). The matrix
    behind the trial, downgrade and upgrade reports: one row per observed (from, to) pair.
    """
    nexts = with_next_plan(events).where(F.col("next_plan").isNotNull())
    return nexts.groupBy(
        F.col("plan_id").cast("int").alias("from_plan"), F.col("next_plan").cast("int").alias("to_plan")
    ).agg(
        F.count(F.lit(1)).cast("long").alias("transitions"),
        F.count_distinct(KEY).cast("long").alias("customers"),
    ).select(
        "from_plan",
        plan_name("from_plan").alias("from_plan_name"),
        "to_plan",
        plan_name("to_plan").alias("to_plan_name"),
        "transitions",
        "customers",
    )


def plan_transitions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan_transitions(load(spark, data_dir))


PLAN_TRANSITIONS_SQL = _SQL_NEXT.format(where="") + f"""
SELECT CAST(n.plan_id AS INTEGER) AS from_plan, a.plan_name AS from_plan_name,
       CAST(n.next_plan AS INTEGER) AS to_plan, b.plan_name AS to_plan_name,
       CAST(COUNT(*) AS BIGINT) AS transitions, CAST(COUNT(DISTINCT n.customer_id) AS BIGINT) AS customers
FROM n
LEFT JOIN {_SQL_PLANS.replace(" AS p(", " AS a(")} ON n.plan_id = a.plan_id
LEFT JOIN {_SQL_PLANS.replace(" AS p(", " AS b(")} ON n.next_plan = b.plan_id
WHERE n.next_plan IS NOT NULL
GROUP BY 1, 2, 3, 4
"""


# --- upgrades to the annual plan ---------------------------------------------------------------


def annual_upgrades(events: DataFrame, before: dt.date = YEAR_CUTOFF) -> DataFrame:
    """Distinct customers with a pro annual start strictly before ``before``."""
    annual = events.where((F.col("plan_id") == PRO_ANNUAL) & (F.col("start_date") < F.lit(before)))
    return annual.agg(F.count_distinct(KEY).cast("long").alias("customers_upgraded_to_annual_plan"))


def annual_upgrades_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return annual_upgrades(load(spark, data_dir))


ANNUAL_UPGRADES_SQL = """
SELECT CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers_upgraded_to_annual_plan
FROM plan_events WHERE plan_id = 3 AND start_date < DATE '2020-12-31'
"""


def days_to_annual(events: DataFrame) -> DataFrame:
    """Days from the customer's first non-churn event to each distinct pro annual start."""
    first = F.min(F.when(F.col("plan_id") != CHURN, F.col("start_date"))).over(Window.partitionBy(KEY))
    return (
        distinct_events(events)
        .withColumn("_first", first)
        .where(F.col("plan_id") == PRO_ANNUAL)
        .select(KEY, F.datediff("start_date", "_first").cast("int").alias("days_to_upgrade"))
    )


def days_to_annual_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return days_to_annual(load(spark, data_dir))


_SQL_DAYS = """
WITH d AS (SELECT DISTINCT customer_id, plan_id, start_date FROM plan_events),
f AS (SELECT customer_id, MIN(start_date) AS first_date FROM d WHERE plan_id <> 4 GROUP BY customer_id),
u AS (
  SELECT d.customer_id, CAST(d.start_date - f.first_date AS INTEGER) AS days_to_upgrade
  FROM d LEFT JOIN f USING (customer_id) WHERE d.plan_id = 3
)
"""

DAYS_TO_ANNUAL_SQL = _SQL_DAYS + "SELECT customer_id, days_to_upgrade FROM u"


def avg_days_to_annual(events: DataFrame) -> DataFrame:
    """Ceiling of the mean days to the annual plan."""
    days = days_to_annual(events)
    return days.agg(
        F.ceil(F.avg("days_to_upgrade")).cast("long").alias("average_days_customer_takes_to_upgrade_to_annual_plan")
    )


def avg_days_to_annual_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_days_to_annual(load(spark, data_dir))


AVG_DAYS_TO_ANNUAL_SQL = _SQL_DAYS + """
SELECT CAST(CEIL(AVG(days_to_upgrade)) AS BIGINT) AS average_days_customer_takes_to_upgrade_to_annual_plan FROM u
"""


def days_to_annual_range(events: DataFrame) -> DataFrame:
    """Fewest and most days taken to reach the annual plan."""
    days = days_to_annual(events)
    return days.agg(
        F.min("days_to_upgrade").cast("int").alias("min_days"),
        F.max("days_to_upgrade").cast("int").alias("max_days"),
    )


def days_to_annual_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return days_to_annual_range(load(spark, data_dir))


DAYS_TO_ANNUAL_RANGE_SQL = _SQL_DAYS + """
SELECT CAST(MIN(days_to_upgrade) AS INTEGER) AS min_days, CAST(MAX(days_to_upgrade) AS INTEGER) AS max_days FROM u
"""


def upgrade_bucket(days: Column) -> Column:
    """30-day bucket number: ceiling(days / 30), at least 1, at most 12."""
    return F.least(F.lit(MAX_BUCKET), F.greatest(F.lit(1), F.ceil(days.cast("double") / BUCKET_DAYS))).cast("int")


def bucket_label(bucket: Column) -> Column:
    """'0-30 days' for bucket 1, else '<30(b-1)>-<30b> days'."""
    lo = (bucket - 1) * BUCKET_DAYS
    hi = bucket * BUCKET_DAYS
    return F.concat(lo.cast("string"), F.lit("-"), hi.cast("string"), F.lit(" days"))


def upgrade_buckets(events: DataFrame) -> DataFrame:
    """Ceiling of the mean days to the annual plan within each 30-day bucket."""
    days = days_to_annual(events).withColumn("_b", upgrade_bucket(F.col("days_to_upgrade")))
    return days.groupBy("_b").agg(
        F.ceil(F.avg("days_to_upgrade")).cast("long").alias("average_days_to_upgrade")
    ).select(bucket_label(F.col("_b")).alias("upgrade_periods"), "average_days_to_upgrade")


def upgrade_buckets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return upgrade_buckets(load(spark, data_dir))


UPGRADE_BUCKETS_SQL = _SQL_DAYS + """,
b AS (SELECT days_to_upgrade, LEAST(12, GREATEST(1, CEIL(days_to_upgrade / 30)))::INTEGER AS b FROM u)
SELECT CAST((b - 1) * 30 AS VARCHAR) || '-' || CAST(b * 30 AS VARCHAR) || ' days' AS upgrade_periods,
       CAST(CEIL(AVG(days_to_upgrade)) AS BIGINT) AS average_days_to_upgrade
FROM b GROUP BY b
"""


def cohort_retention(events: DataFrame) -> DataFrame:
    """Of the customers who joined in each month, how many are subscribed at every later month's end.

    A customer joins with their first event other than churn, and is subscribed unless their latest
    event is churn; on one day the highest plan is the latest. Only changes of state are summed per
    cohort and month, so quiet customers cost nothing.
    """
    month = F.trunc("start_date", "month").alias("month")
    last = F.max(F.struct("start_date", "plan_id"))["plan_id"] != CHURN
    joined = F.min(F.when(F.col("plan_id") != CHURN, F.trunc("start_date", "month")))
    states = events.where(known_plan()).groupBy(KEY, month).agg(last.cast("int").alias("on"), joined.alias("joined"))
    of_customer = Window.partitionBy(KEY)
    moves = states.select(
        "month",
        F.min("joined").over(of_customer).alias("cohort_month"),
        (F.col("on") - F.coalesce(F.lag("on").over(of_customer.orderBy("month")), F.lit(0))).alias("move"),
        (F.row_number().over(of_customer.orderBy("month")) == 1).alias("first"),
    )
    summed = moves.groupBy("cohort_month", "month").agg(F.sum("move").alias("move"), F.count_if("first").alias("customers"))
    latest = F.max("month").over(Window.partitionBy())
    summed = summed.withColumn("latest", latest).where("cohort_month is not null")
    months = F.sequence("cohort_month", "latest", F.expr("INTERVAL 1 MONTH"))
    cohorts = summed.groupBy("cohort_month", "latest").agg(F.sum("customers").alias("customers"))
    grid = cohorts.select("cohort_month", "customers", F.posexplode(months).alias("months_since_join", "month"))
    # Churn before joining changes nothing: such customers start at 0.
    so_far = Window.partitionBy("cohort_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    subscribed = F.sum(F.coalesce("move", F.lit(0))).over(so_far)
    kept = grid.join(summed.select("cohort_month", "month", "move"), ["cohort_month", "month"], "left")
    return kept.withColumn("subscribed", subscribed).select(
        "cohort_month",
        "months_since_join",
        "customers",
        "subscribed",
        ratio_half_up("subscribed", "customers", scale=1, factor=100).alias("retention_pct"),
    )


def cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_retention(load(spark, data_dir))


COHORT_RETENTION_SQL = f"""
WITH e AS (SELECT DISTINCT customer_id, plan_id, start_date FROM plan_events WHERE plan_id BETWEEN 0 AND 4),
c AS (SELECT customer_id, CAST(date_trunc('month', MIN(start_date)) AS DATE) AS cohort FROM e WHERE plan_id <> 4 GROUP BY 1),
m AS (SELECT DISTINCT cohort, CAST(g AS DATE) AS month FROM c,
      LATERAL unnest(generate_series(cohort, (SELECT MAX(start_date) FROM e), INTERVAL 1 MONTH)) AS t(g)),
s AS (SELECT c.customer_id, m.cohort, m.month, arg_max(e.plan_id, epoch_ms(CAST(e.start_date AS TIMESTAMP)) + e.plan_id) AS plan_id
      FROM c JOIN m ON c.cohort = m.cohort JOIN e ON e.customer_id = c.customer_id AND e.start_date <= last_day(m.month)
      GROUP BY 1, 2, 3),
r AS (SELECT cohort, month, COUNT(*) AS n, COUNT(CASE WHEN plan_id <> 4 THEN 1 END) AS k FROM s GROUP BY 1, 2)
SELECT cohort AS cohort_month,
       CAST((year(month) - year(cohort)) * 12 + month(month) - month(cohort) AS INTEGER) AS months_since_join,
       n AS customers, k AS subscribed, {_sql_half_up("k", "n", 1, 100)} AS retention_pct
FROM r
"""


def payments(events: DataFrame, plans: DataFrame, year: int = 2020) -> DataFrame:
    """What each customer pays in ``year``, on which day and for which plan.

    Monthly plans are due on their start and every whole month after, the annual plan once; of a
    customer's events on one day the highest plan counts. The first payment after an upgrade is
    less by the old plan's price, unless the old plan would have been due again that day.
    """
    daily = events.where(known_plan()).groupBy(KEY, "start_date").agg(F.max("plan_id").alias("plan_id"))
    order = Window.partitionBy(KEY).orderBy("start_date")
    runs = daily.withColumns(
        {
            "until": F.least(F.coalesce(F.lead("start_date").over(order), F.lit(dt.date(year + 1, 1, 1))), F.lit(dt.date(year + 1, 1, 1))),
            "old_plan": F.lag("plan_id").over(order),
            "old_start": F.lag("start_date").over(order),
        }
    ).where(F.col("plan_id").isin(BASIC_MONTHLY, PRO_MONTHLY, PRO_ANNUAL) & (F.col("start_date") < F.col("until")))
    months = F.when(F.col("plan_id") == PRO_ANNUAL, 0).otherwise(F.ceil(F.months_between("until", "start_date")).cast("int"))
    due = runs.select("*", F.explode(F.sequence(F.lit(0), months)).alias("month"))
    due = due.withColumn("payment_date", F.add_months("start_date", F.col("month")))
    due = due.where((F.col("payment_date") < F.col("until")) & (F.year("payment_date") == year))
    apart = (F.year("start_date") - F.year("old_start")) * 12 + F.month("start_date") - F.month("old_start")
    due_again = F.add_months("old_start", apart) == F.col("start_date")
    upgraded = F.col("old_plan").isin(BASIC_MONTHLY, PRO_MONTHLY) & (F.col("plan_id") > F.col("old_plan"))
    credited = (F.col("month") == 0) & F.coalesce(upgraded, F.lit(False)) & ~F.coalesce(due_again, F.lit(False))
    prices = plans.select(F.col("plan_id").cast("int").alias("plan_id"), "plan_name", "price_cents")
    old = prices.select(F.col("plan_id").alias("old_plan"), F.col("price_cents").alias("old_price"))
    priced = due.withColumn("credited", credited).join(prices, "plan_id", "left").join(old, "old_plan", "left")
    amount = F.col("price_cents") - F.when(F.col("credited"), F.col("old_price")).otherwise(0)
    return priced.select(KEY, "payment_date", "plan_id", "plan_name", amount.cast("long").alias("amount_cents"))


def payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payment schedule of 2020."""
    return payments(load(spark, data_dir), read_table(spark, data_dir, "plans"))


def revenue_movement(events: DataFrame, plans: DataFrame) -> DataFrame:
    """How monthly recurring revenue changes from month to month: new, expanded, reduced and lost.

    What a customer pays counts by their plan at the end of the month, an annual plan by a twelfth. Only
    months in which a customer has an event can change it, so nothing is worked out for the others.
    """
    known = events.where(known_plan())
    latest = F.max(F.struct("start_date", "plan_id")).alias("latest")
    monthly = known.groupBy(KEY, F.trunc("start_date", "month").alias("month")).agg(latest)
    price = F.when(F.col("plan_id").isin(BASIC_MONTHLY, PRO_MONTHLY), F.col("price_cents")).when(
        F.col("plan_id") == PRO_ANNUAL, ratio_half_up("price_cents", F.lit(12), scale=0).cast("long")
    )
    prices = plans.select(F.col("plan_id").cast("int").alias("plan_id"), price.alias("now"))
    paid = monthly.select(KEY, "month", "latest.plan_id").join(prices, "plan_id", "left").fillna(0, ["now"])
    before = F.coalesce(F.lag("now").over(Window.partitionBy(KEY).orderBy("month")), F.lit(0))
    moved = paid.withColumn("before", before).withColumn("change", F.col("now") - F.col("before"))
    kinds = {
        "new_cents": (F.col("before") == 0) & (F.col("now") > 0),
        "expansion_cents": (F.col("before") > 0) & (F.col("change") > 0),
        "contraction_cents": (F.col("now") > 0) & (F.col("change") < 0),
        "lost_cents": (F.col("now") == 0) & (F.col("change") < 0),
    }
    totals = moved.groupBy("month").agg(
        F.sum("change").alias("change"), *(F.sum(F.when(of_kind, F.abs("change")).otherwise(0)).alias(c) for c, of_kind in kinds.items())
    )
    first, last = (F.trunc(f("start_date"), "month") for f in (F.min, F.max))
    span = known.agg(first.alias("first"), last.alias("last")).where("first IS NOT NULL")
    months = span.select(F.explode(F.expr("sequence(first, last, INTERVAL 1 MONTH)")).alias("month"))
    every = months.join(totals, "month", "left").fillna(0)
    closing = F.sum("change").over(Window.orderBy("month"))
    named = {"opening_cents": closing - F.col("change")} | {c: F.col(c) for c in kinds} | {"closing_cents": closing}
    return every.select("month", *(v.cast("long").alias(c) for c, v in named.items()))


def revenue_movement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_movement(load(spark, data_dir), read_table(spark, data_dir, "plans"))


REVENUE_MOVEMENT_SQL = """
WITH e AS (SELECT * FROM plan_events WHERE plan_id BETWEEN 0 AND 4),
m AS (SELECT CAST(g AS DATE) AS month FROM (SELECT date_trunc('month', MIN(start_date)) AS a, MAX(start_date) AS b FROM e),
      LATERAL unnest(generate_series(a, CAST(b AS TIMESTAMP), INTERVAL 1 MONTH)) AS t(g)),
c AS (SELECT DISTINCT customer_id FROM e),
p AS (SELECT customer_id, month, (SELECT plan_id FROM e WHERE e.customer_id = c.customer_id AND start_date <= last_day(month)
                                  ORDER BY start_date DESC, plan_id DESC LIMIT 1) AS plan_id FROM c, m),
r AS (SELECT customer_id, month, COALESCE(CASE WHEN p.plan_id IN (1, 2) THEN price_cents
                                               WHEN p.plan_id = 3 THEN (2 * price_cents + 12) // 24 END, 0) AS v
      FROM p LEFT JOIN plans USING (plan_id)),
d AS (SELECT month, v, COALESCE(lag(v) OVER (PARTITION BY customer_id ORDER BY month), 0) AS o FROM r)
SELECT month, CAST(SUM(o) AS BIGINT) AS opening_cents, CAST(SUM(CASE WHEN o = 0 THEN v ELSE 0 END) AS BIGINT) AS new_cents,
       CAST(SUM(CASE WHEN o > 0 AND v > o THEN v - o ELSE 0 END) AS BIGINT) AS expansion_cents,
       CAST(SUM(CASE WHEN v > 0 AND v < o THEN o - v ELSE 0 END) AS BIGINT) AS contraction_cents,
       CAST(SUM(CASE WHEN v = 0 THEN o ELSE 0 END) AS BIGINT) AS lost_cents, CAST(SUM(v) AS BIGINT) AS closing_cents
FROM d GROUP BY month
"""
