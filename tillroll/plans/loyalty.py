"""Diner loyalty scheme: spend, visits, favourites, membership and points.

Inputs: ``diner_purchases`` (one row per item bought, no key, legitimate repeats, a few hot
regulars), ``diner_menu`` (a small fixed dimension) and ``diner_members`` (one row per enrolled
customer; grows with the customer base).

Plan shape: the menu is small and is joined by Spark's size-checked automatic broadcast.
Members grow with the data, so every query that needs members first collapses purchases to
``(customer, day, product) -> n`` (map-side combined) and joins or windows that compact frame;
a customer holding a large share of all purchases never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import ratio_half_up
from tillroll.operators import counted, expand_counts, keep_group_max, nearest_event_day, top_k
from tillroll.sources import TableSet, replace_table

PROMO_CUTOFF = dt.date(2021, 2, 1)
# Points per dollar: the bonus product and rate, and the base rate.
BONUS_PRODUCT = "sushi"
BONUS_RATE = 20
BASE_RATE = 10
PROMO_DAYS = 7
# Days compared before and after a member joins.
EFFECT_DAYS = 28

KEY = "customer_id"


class LoyaltyTables(TableSet):
    purchases: DataFrame
    menu: DataFrame
    members: DataFrame

    TABLES = {
        "purchases": "diner_purchases",
        "menu": "diner_menu",
        "members": "diner_members",
    }


def load(spark: SparkSession, data_dir: str) -> LoyaltyTables:
    """The three loyalty inputs, each read with its declared schema when a job first uses it."""
    return LoyaltyTables.read(spark, data_dir)


def _compact(purchases: DataFrame) -> DataFrame:
    return counted(purchases, [KEY, "order_date", "product_id"])


def _rate(bonus_days=None):
    rate = F.when(F.col("product_name") == BONUS_PRODUCT, F.lit(BONUS_RATE))
    if bonus_days is not None:
        rate = rate.when(bonus_days, F.lit(BONUS_RATE))
    return rate.otherwise(F.lit(BASE_RATE))


def _in_promo_week() -> F.Column:
    join = F.col("join_date")
    return F.col("order_date").between(join, F.date_add(join, PROMO_DAYS - 1))


# --- scan --------------------------------------------------------------------------------------


def scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all three inputs with declared schemas; register and return the typed purchases."""
    tables = load(spark, data_dir)
    tables.purchases.createOrReplaceTempView("diner_purchases")
    tables.menu.createOrReplaceTempView("diner_menu")
    tables.members.createOrReplaceTempView("diner_members")
    return tables.purchases


SCAN_SQL = "SELECT customer_id, order_date, product_id FROM diner_purchases"


# --- spend and visits --------------------------------------------------------------------------


def total_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Sum of menu price per customer; purchases of products off the menu are dropped."""
    return (
        purchases.join(menu, "product_id")
        .groupBy(KEY)
        .agg(F.sum("price").cast("long").alias("total_amount_spent"))
    )


def total_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load(spark, data_dir)
    return total_spend(t.purchases, t.menu)


TOTAL_SPEND_SQL = """
SELECT p.customer_id, CAST(SUM(m.price) AS BIGINT) AS total_amount_spent
FROM diner_purchases p JOIN diner_menu m ON p.product_id = m.product_id
GROUP BY p.customer_id
"""


def visit_days(purchases: DataFrame) -> DataFrame:
    """Distinct purchase days per customer, whatever was bought."""
    return purchases.groupBy(KEY).agg(F.count_distinct("order_date").alias("number_days_visited"))


def visit_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return visit_days(load(spark, data_dir).purchases)


VISIT_DAYS_SQL = """
SELECT customer_id, COUNT(DISTINCT order_date) AS number_days_visited
FROM diner_purchases GROUP BY customer_id
"""


# --- items -------------------------------------------------------------------------------------


def first_items(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Distinct menu products each customer bought on their first purchase day.

    The first day is taken over all purchases, off-menu products included.
    """
    compact = _compact(purchases)
    first = F.min("order_date").over(Window.partitionBy(KEY))
    on_first = compact.withColumn("_first", first).where(F.col("order_date") == F.col("_first"))
    return on_first.join(menu, "product_id").select(KEY, "product_id", "product_name")


def first_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load(spark, data_dir)
    return first_items(t.purchases, t.menu)


FIRST_ITEMS_SQL = """
WITH firsts AS (
  SELECT customer_id, MIN(order_date) AS d FROM diner_purchases GROUP BY customer_id
)
SELECT DISTINCT p.customer_id, p.product_id, m.product_name
FROM diner_purchases p
JOIN firsts f ON p.customer_id = f.customer_id AND p.order_date = f.d
JOIN diner_menu m ON p.product_id = m.product_id
"""


def top_item(purchases: DataFrame) -> DataFrame:
    """The product with most purchase rows; ties to the smallest product id."""
    counts = purchases.groupBy("product_id").agg(F.count(F.lit(1)).alias("num_times_purchased"))
    return top_k(counts, [F.desc("num_times_purchased"), F.asc("product_id")], 1)


def top_item_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_item(load(spark, data_dir).purchases)


TOP_ITEM_SQL = """
SELECT product_id, COUNT(*) AS num_times_purchased
FROM diner_purchases GROUP BY product_id
ORDER BY num_times_purchased DESC, product_id ASC LIMIT 1
"""


def top_item_by_customer(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """How often each customer bought the overall top product; non-buyers absent."""
    top = top_item(purchases).select("product_id")
    bought = purchases.join(top, "product_id", "left_semi")
    per_customer = bought.groupBy(KEY, "product_id").agg(F.count(F.lit(1)).alias("times_purchased"))
    return per_customer.join(menu, "product_id", "left").select(
        KEY,
        F.col("product_id").alias("most_purchased_product_id"),
        F.col("product_name").alias("most_purchased_product_name"),
        "times_purchased",
    )


def top_item_by_customer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load(spark, data_dir)
    return top_item_by_customer(t.purchases, t.menu)


TOP_ITEM_BY_CUSTOMER_SQL = """
WITH top AS (
  SELECT product_id FROM diner_purchases GROUP BY product_id
  ORDER BY COUNT(*) DESC, product_id ASC LIMIT 1
)
SELECT p.customer_id, p.product_id AS most_purchased_product_id,
       m.product_name AS most_purchased_product_name, COUNT(*) AS times_purchased
FROM diner_purchases p JOIN top t ON p.product_id = t.product_id
LEFT JOIN diner_menu m ON p.product_id = m.product_id
GROUP BY p.customer_id, p.product_id, m.product_name
"""


def favourite_items(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's most often bought menu products, all ties kept."""
    counts = purchases.join(menu, "product_id").groupBy(KEY, "product_id", "product_name").agg(
        F.count(F.lit(1)).alias("n")
    )
    return keep_group_max(counts, [KEY], "n").select(
        KEY,
        F.col("product_id").alias("popular_item_id"),
        F.col("product_name").alias("popular_item_name"),
    )


def favourite_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load(spark, data_dir)
    return favourite_items(t.purchases, t.menu)


FAVOURITE_ITEMS_SQL = """
WITH c AS (
  SELECT p.customer_id, p.product_id, m.product_name, COUNT(*) AS n
  FROM diner_purchases p JOIN diner_menu m ON p.product_id = m.product_id
  GROUP BY 1, 2, 3
)
SELECT customer_id, product_id AS popular_item_id, product_name AS popular_item_name
FROM c WHERE n = (SELECT MAX(n) FROM c c2 WHERE c2.customer_id = c.customer_id)
"""


# --- membership --------------------------------------------------------------------------------


def _around_join(tables: LoyaltyTables, direction: str, inclusive: bool) -> DataFrame:
    day = nearest_event_day(
        _compact(tables.purchases),
        tables.members,
        KEY,
        "order_date",
        "join_date",
        direction=direction,
        inclusive=inclusive,
    )
    rows = expand_counts(day.join(tables.menu, "product_id"), "n")
    return rows.select(KEY, "product_id", "product_name")


def first_after_join(tables: LoyaltyTables) -> DataFrame:
    """Purchase rows of each member's first purchase day on or after joining; repeats kept."""
    return _around_join(tables, "forward", True)


def first_after_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_after_join(load(spark, data_dir))


FIRST_AFTER_JOIN_SQL = """
WITH d AS (
  SELECT p.customer_id, MIN(p.order_date) AS day
  FROM diner_purchases p JOIN diner_members mb ON p.customer_id = mb.customer_id
  WHERE p.order_date >= mb.join_date GROUP BY p.customer_id
)
SELECT p.customer_id, p.product_id, m.product_name
FROM diner_purchases p JOIN d ON p.customer_id = d.customer_id AND p.order_date = d.day
JOIN diner_menu m ON p.product_id = m.product_id
"""


def last_before_join(tables: LoyaltyTables) -> DataFrame:
    """Purchase rows of each member's last purchase day strictly before joining; repeats kept."""
    return _around_join(tables, "backward", False)


def last_before_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return last_before_join(load(spark, data_dir))


LAST_BEFORE_JOIN_SQL = """
WITH d AS (
  SELECT p.customer_id, MAX(p.order_date) AS day
  FROM diner_purchases p JOIN diner_members mb ON p.customer_id = mb.customer_id
  WHERE p.order_date < mb.join_date GROUP BY p.customer_id
)
SELECT p.customer_id, p.product_id, m.product_name
FROM diner_purchases p JOIN d ON p.customer_id = d.customer_id AND p.order_date = d.day
JOIN diner_menu m ON p.product_id = m.product_id
"""


def pre_join_spend(tables: LoyaltyTables) -> DataFrame:
    """Items (all products) and menu spend of each member before joining."""
    before = (
        _compact(tables.purchases)
        .join(tables.members, KEY)
        .where(F.col("order_date") < F.col("join_date"))
        .join(tables.menu, "product_id", "left")
    )
    return before.groupBy(KEY).agg(
        F.sum("n").cast("long").alias("total_items_purchased"),
        F.sum(F.col("price") * F.col("n")).cast("long").alias("total_amount_spent"),
    )


def pre_join_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pre_join_spend(load(spark, data_dir))


PRE_JOIN_SPEND_SQL = """
SELECT p.customer_id, COUNT(*) AS total_items_purchased,
       CAST(SUM(m.price) AS BIGINT) AS total_amount_spent
FROM diner_purchases p JOIN diner_members mb ON p.customer_id = mb.customer_id
LEFT JOIN diner_menu m ON p.product_id = m.product_id
WHERE p.order_date < mb.join_date
GROUP BY p.customer_id
"""


# --- points ------------------------------------------------------------------------------------


def points(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """10 points per dollar, 20 for the bonus product, for every customer with a menu purchase."""
    priced = purchases.join(menu, "product_id")
    return priced.groupBy(KEY).agg(F.sum(F.col("price") * _rate()).cast("long").alias("points"))


def points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load(spark, data_dir)
    return points(t.purchases, t.menu)


POINTS_SQL = """
SELECT p.customer_id,
       CAST(SUM(m.price * CASE WHEN m.product_name = 'sushi' THEN 20 ELSE 10 END) AS BIGINT) AS points
FROM diner_purchases p JOIN diner_menu m ON p.product_id = m.product_id
GROUP BY p.customer_id
"""


def promo_points(tables: LoyaltyTables, cutoff: dt.date = PROMO_CUTOFF) -> DataFrame:
    """Members' points for orders before ``cutoff``; double points in the week after joining."""
    rows = (
        _compact(tables.purchases)
        .where(F.col("order_date") < F.lit(cutoff))
        .join(tables.members, KEY)
        .join(tables.menu, "product_id")
    )
    earned = F.col("price") * F.col("n") * _rate(_in_promo_week())
    return rows.groupBy(KEY).agg(F.sum(earned).cast("long").alias("total_january_points"))


def promo_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return promo_points(load(spark, data_dir))


PROMO_POINTS_SQL = """
SELECT p.customer_id,
       CAST(SUM(m.price * CASE WHEN m.product_name = 'sushi' THEN 20
                              WHEN p.order_date BETWEEN mb.join_date AND mb.join_date + 6 THEN 20
                              ELSE 10 END) AS BIGINT) AS total_january_points
FROM diner_purchases p JOIN diner_members mb ON p.customer_id = mb.customer_id
JOIN diner_menu m ON p.product_id = m.product_id
WHERE p.order_date < DATE '2021-02-01'
GROUP BY p.customer_id
"""


def monthly_points(tables: LoyaltyTables) -> DataFrame:
    """Members' points per calendar month under the promotion rules: 20 per dollar for the
    bonus product or in the first week after joining, else 10; no cut-off date."""
    rows = _compact(tables.purchases).join(tables.members, KEY).join(tables.menu, "product_id")
    earned = F.col("price") * F.col("n") * _rate(_in_promo_week())
    return rows.groupBy(KEY, F.trunc("order_date", "month").alias("month")).agg(
        F.sum(earned).cast("long").alias("points")
    )


def monthly_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_points(load(spark, data_dir))


MONTHLY_POINTS_SQL = """
SELECT p.customer_id, CAST(date_trunc('month', p.order_date) AS DATE) AS month,
       CAST(SUM(m.price * CASE WHEN m.product_name = 'sushi' THEN 20
                              WHEN p.order_date BETWEEN mb.join_date AND mb.join_date + 6 THEN 20
                              ELSE 10 END) AS BIGINT) AS points
FROM diner_purchases p JOIN diner_members mb ON p.customer_id = mb.customer_id
JOIN diner_menu m ON p.product_id = m.product_id
GROUP BY 1, 2
"""


# --- member flag and rank ----------------------------------------------------------------------


def _flagged_compact(tables: LoyaltyTables) -> DataFrame:
    rows = (
        _compact(tables.purchases)
        .join(tables.menu, "product_id")
        .join(tables.members, KEY, "left")
    )
    is_member = F.col("join_date").isNotNull() & (F.col("order_date") >= F.col("join_date"))
    return rows.withColumn("member", F.when(is_member, "Y").otherwise("N"))


FLAG_COLUMNS = [KEY, "order_date", "product_name", "price", "member"]


def member_flag(tables: LoyaltyTables) -> DataFrame:
    """Every menu purchase row flagged 'Y' from the buyer's join date on, else 'N'."""
    return expand_counts(_flagged_compact(tables), "n").select(*FLAG_COLUMNS)


def member_flag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag purchases and store them as table ``loyalty_member_flag`` (replaced on rerun)."""
    return replace_table(member_flag(load(spark, data_dir)), "loyalty_member_flag", data_dir)


MEMBER_FLAG_SQL = """
SELECT p.customer_id, p.order_date, m.product_name, m.price,
       CASE WHEN mb.join_date IS NOT NULL AND p.order_date >= mb.join_date THEN 'Y' ELSE 'N' END AS member
FROM diner_purchases p JOIN diner_menu m ON p.product_id = m.product_id
LEFT JOIN diner_members mb ON p.customer_id = mb.customer_id
"""


def member_rank(tables: LoyaltyTables) -> DataFrame:
    """Flagged rows plus the rank, with gaps, of the date among the customer's member rows.

    The rank is one plus the member rows on earlier days: a range window over the compacted
    purchases (one row per customer, day and product), so one shuffle by customer serves it and
    a busy customer's partition is bounded by days and products, not by purchases.
    """
    flagged = _flagged_compact(tables)
    is_member = F.col("member") == "Y"
    earlier = (
        Window.partitionBy(KEY)
        .orderBy(F.unix_date("order_date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    before = F.sum(F.when(is_member, F.col("n")).otherwise(F.lit(0))).over(earlier)
    ranked = flagged.withColumn(
        "ranking", F.when(is_member, F.coalesce(before, F.lit(0)) + 1).cast("long")
    )
    return expand_counts(ranked, "n").select(*FLAG_COLUMNS, "ranking")


def member_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return member_rank(load(spark, data_dir))


MEMBER_RANK_SQL = """
WITH f AS (
  SELECT p.customer_id, p.order_date, m.product_name, m.price,
         CASE WHEN mb.join_date IS NOT NULL AND p.order_date >= mb.join_date THEN 'Y' ELSE 'N' END AS member
  FROM diner_purchases p JOIN diner_menu m ON p.product_id = m.product_id
  LEFT JOIN diner_members mb ON p.customer_id = mb.customer_id
)
SELECT *, CASE WHEN member = 'Y'
               THEN RANK() OVER (PARTITION BY customer_id, member ORDER BY order_date) END AS ranking
FROM f
"""


# --- customer report ---------------------------------------------------------------------------


def customer_report(tables: LoyaltyTables, cutoff: dt.date = PROMO_CUTOFF) -> DataFrame:
    """One row per buyer: join date, spend, visit days, points and promotion points."""
    rows = (
        _compact(tables.purchases)
        .join(tables.menu, "product_id", "left")
        .join(tables.members, KEY, "left")
    )
    on_menu = F.col("price").isNotNull()
    qualifies = on_menu & (F.col("order_date") < F.lit(cutoff))
    value = F.col("price") * F.col("n")
    report = rows.groupBy(KEY).agg(
        F.max("join_date").alias("join_date"),
        F.coalesce(F.sum(F.when(on_menu, value)), F.lit(0)).cast("long").alias("total_amount_spent"),
        F.count_distinct("order_date").alias("number_days_visited"),
        F.coalesce(F.sum(F.when(on_menu, value * _rate())), F.lit(0)).cast("long").alias("points"),
        F.sum(F.when(qualifies, value * _rate(_in_promo_week()))).cast("long").alias("_promo"),
    )
    promo = F.when(F.col("join_date").isNotNull(), F.coalesce(F.col("_promo"), F.lit(0)))
    return report.select(
        KEY,
        "join_date",
        "total_amount_spent",
        "number_days_visited",
        "points",
        promo.cast("long").alias("total_january_points"),
    )


def customer_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-buyer report and store it as table ``loyalty_customer_report``."""
    return replace_table(customer_report(load(spark, data_dir)), "loyalty_customer_report", data_dir)


CUSTOMER_REPORT_SQL = """
SELECT p.customer_id, MAX(mb.join_date) AS join_date,
  CAST(COALESCE(SUM(m.price), 0) AS BIGINT) AS total_amount_spent,
  COUNT(DISTINCT p.order_date) AS number_days_visited,
  CAST(COALESCE(SUM(m.price * CASE WHEN m.product_name = 'sushi' THEN 20 ELSE 10 END), 0) AS BIGINT) AS points,
  CAST(CASE WHEN MAX(mb.join_date) IS NOT NULL THEN COALESCE(SUM(CASE WHEN m.price IS NOT NULL
         AND p.order_date < DATE '2021-02-01' THEN m.price *
         CASE WHEN m.product_name = 'sushi' THEN 20
              WHEN p.order_date BETWEEN mb.join_date AND mb.join_date + 6 THEN 20 ELSE 10 END END), 0)
       END AS BIGINT) AS total_january_points
FROM diner_purchases p LEFT JOIN diner_menu m ON p.product_id = m.product_id
LEFT JOIN diner_members mb ON p.customer_id = mb.customer_id
GROUP BY p.customer_id
"""


def product_pairs(tables: LoyaltyTables) -> DataFrame:
    """Menu products bought together on one visit, and how much more often than by chance.

    A visit is a customer's day with at least one menu product. Visits are first counted by what
    was bought, of which a menu allows few combinations, so pairs are formed from these counts.
    """
    menu = tables.menu.select("product_id").distinct()
    bought = tables.purchases.join(menu, "product_id").groupBy(KEY, "order_date")
    baskets = bought.agg(F.array_sort(F.collect_set("product_id")).alias("basket")).groupBy("basket").agg(
        F.count(F.lit(1)).alias("visits")
    )
    all_visits = baskets.agg(F.sum("visits")).scalar()
    single = baskets.select(F.explode("basket").alias("product"), "visits").groupBy("product").agg(F.sum("visits").alias("visits"))
    pairs = (
        baskets.select("basket", "visits", F.explode("basket").alias("product_a"))
        .select("visits", "product_a", F.explode("basket").alias("product_b"))
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.sum("visits").alias("visits_together"))
    )
    for side in ("a", "b"):
        pairs = pairs.join(single.select(F.col("product").alias(f"product_{side}"), F.col("visits").alias(side)), f"product_{side}")
    lift = F.col("visits_together") * all_visits.cast("double") / (F.col("a") * F.col("b").cast("double"))
    return pairs.select("product_a", "product_b", "visits_together", lift.alias("lift"))


def product_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_pairs(load(spark, data_dir))


PRODUCT_PAIRS_SQL = """
WITH v AS (SELECT DISTINCT customer_id, order_date, product_id FROM diner_purchases
           WHERE product_id IN (SELECT product_id FROM diner_menu)),
n AS (SELECT COUNT(*) AS n FROM (SELECT DISTINCT customer_id, order_date FROM v)),
p AS (SELECT product_id, COUNT(*) AS n FROM v GROUP BY 1),
t AS (SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS visits_together
      FROM v a JOIN v b ON a.customer_id = b.customer_id AND a.order_date = b.order_date AND a.product_id < b.product_id
      GROUP BY 1, 2)
SELECT product_a, product_b, visits_together,
       visits_together * CAST(n.n AS DOUBLE) / (pa.n * CAST(pb.n AS DOUBLE)) AS lift
FROM t CROSS JOIN n JOIN p pa ON pa.product_id = product_a JOIN p pb ON pb.product_id = product_b
"""


def join_effect(tables: LoyaltyTables, days: int = EFFECT_DAYS) -> DataFrame:
    """Visits and spend of members in the ``days`` before they joined and from that day on, by join month.

    Only members whose whole span lies within the dates of the purchases count. A visit is a day with
    any purchase; products that aren't on the menu add nothing to the spend.
    """
    first, last = (tables.purchases.agg(f("order_date")).scalar() for f in (F.min, F.max))
    join = F.col("join_date")
    members = tables.members.where((F.date_sub(join, days) >= first) & (F.date_add(join, days - 1) <= last))
    prices = tables.menu.select("product_id", "price")
    daily = (
        _compact(tables.purchases)
        .join(prices, "product_id", "left")
        .groupBy(KEY, "order_date")
        .agg(F.sum(F.coalesce(F.col("price") * F.col("n"), F.lit(0))).alias("spend"))
    )
    since = F.datediff("order_date", "join_date")
    near = members.join(daily, KEY).where(since.between(-days, days - 1))
    per_member = near.groupBy(KEY).agg(
        *(
            f.alias(f"{name}_{side}")
            for side, there in (("before", since < 0), ("after", since >= 0))
            for name, f in (("visits", F.count_if(there)), ("spend", F.sum(F.when(there, F.col("spend")).otherwise(0))))
        )
    )
    sums = ["visits_before", "visits_after", "spend_before", "spend_after"]
    by_month = (
        members.join(per_member, KEY, "left")
        .groupBy(F.trunc("join_date", "month").alias("join_month"))
        .agg(F.count(F.lit(1)).alias("members"), *(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in sums))
    )
    change = ratio_half_up(F.col("spend_after") - F.col("spend_before"), "spend_before", scale=1, factor=100)
    return by_month.withColumn("spend_change_pct", change)


def join_effect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_effect(load(spark, data_dir))


JOIN_EFFECT_SQL = """
WITH b AS (SELECT MIN(order_date) AS lo, MAX(order_date) AS hi FROM diner_purchases),
m AS (SELECT customer_id, join_date FROM diner_members, b WHERE join_date - 28 >= lo AND join_date + 27 <= hi),
p AS (SELECT m.customer_id, m.join_date, d.order_date, COALESCE(n.price, 0) AS price
      FROM m JOIN diner_purchases d ON d.customer_id = m.customer_id AND d.order_date BETWEEN m.join_date - 28 AND m.join_date + 27
      LEFT JOIN diner_menu n ON n.product_id = d.product_id),
s AS (SELECT customer_id,
             COUNT(DISTINCT CASE WHEN order_date < join_date THEN order_date END) AS vb,
             COUNT(DISTINCT CASE WHEN order_date >= join_date THEN order_date END) AS va,
             SUM(CASE WHEN order_date < join_date THEN price ELSE 0 END) AS sb,
             SUM(CASE WHEN order_date >= join_date THEN price ELSE 0 END) AS sa
      FROM p GROUP BY 1),
t AS (SELECT CAST(date_trunc('month', join_date) AS DATE) AS join_month, COUNT(*) AS members,
             CAST(COALESCE(SUM(vb), 0) AS BIGINT) AS vb, CAST(COALESCE(SUM(va), 0) AS BIGINT) AS va,
             CAST(COALESCE(SUM(sb), 0) AS BIGINT) AS sb, CAST(COALESCE(SUM(sa), 0) AS BIGINT) AS sa
      FROM m LEFT JOIN s ON s.customer_id = m.customer_id GROUP BY 1)
SELECT join_month, members, vb AS visits_before, va AS visits_after, sb AS spend_before, sa AS spend_after,
       CASE WHEN sb <> 0 THEN SIGN(sa - sb) * CAST((2000 * ABS(sa - sb) + sb) // (2 * sb) AS DOUBLE) / 10 END AS spend_change_pct
FROM t
"""
