"""Whom the loyalty scheme should address, and with which products.

Scores compare each customer with all others by counting customers per value of a measure, so nothing
is sorted but the distinct values. Recommendations are worked out once for each distinct set of
products that customers have bought.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import round_half_up
from tillroll.plans.loyalty import KEY, LoyaltyTables, load

SCORES = 5
RECOMMENDED = 3


def _scored(customers: DataFrame, measure: str, score: str, worst_first: bool = True) -> DataFrame:
    """Add ``score``, from 1 to ``SCORES``, by the share of customers that are strictly worse."""
    order = F.asc(measure) if worst_first else F.desc(measure)
    values = customers.groupBy(measure).agg(F.count(F.lit(1)).alias("n"))
    worse = F.coalesce(F.sum("n").over(Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    everyone = F.sum("n").over(Window.partitionBy())
    ranked = values.select(measure, (F.floor(worse * SCORES / everyone) + 1).cast("int").alias(score))
    return customers.join(ranked, measure)


def customer_scores(tables: LoyaltyTables) -> DataFrame:
    """How recently, how often and for how much each customer buys, with a score from 1 to 5 for each."""
    last = tables.purchases.agg(F.max("order_date")).scalar()
    bought = tables.purchases.groupBy(KEY, "order_date", "product_id").agg(F.count(F.lit(1)).alias("n"))
    priced = bought.join(tables.menu.select("product_id", "price"), "product_id", "left")
    daily = priced.groupBy(KEY, "order_date").agg(F.sum(F.coalesce(F.col("n") * F.col("price"), F.lit(0))).alias("spent"))
    customers = daily.groupBy(KEY).agg(
        F.datediff(last, F.max("order_date")).alias("days_since_visit"),
        F.count(F.lit(1)).alias("visit_days"),
        F.sum("spent").cast("long").alias("amount_spent"),
    )
    scored = _scored(customers, "days_since_visit", "recency_score", worst_first=False)
    scored = _scored(_scored(scored, "visit_days", "frequency_score"), "amount_spent", "spend_score")
    return scored.select(KEY, "days_since_visit", "visit_days", "amount_spent", "recency_score", "frequency_score", "spend_score")


def customer_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_scores(load(spark, data_dir))


CUSTOMER_SCORES_SQL = """
WITH c AS (SELECT customer_id, CAST((SELECT MAX(order_date) FROM diner_purchases) - MAX(order_date) AS INTEGER) AS d,
                  COUNT(DISTINCT order_date) AS v, CAST(SUM(COALESCE(price, 0)) AS BIGINT) AS s
           FROM diner_purchases LEFT JOIN diner_menu USING (product_id) GROUP BY 1),
r AS (SELECT *, COUNT(*) OVER () AS n, rank() OVER (ORDER BY d DESC) - 1 AS wd, rank() OVER (ORDER BY v) - 1 AS wv,
             rank() OVER (ORDER BY s) - 1 AS ws FROM c)
SELECT customer_id, d AS days_since_visit, v AS visit_days, s AS amount_spent, CAST(1 + 5 * wd // n AS INTEGER) AS recency_score,
       CAST(1 + 5 * wv // n AS INTEGER) AS frequency_score, CAST(1 + 5 * ws // n AS INTEGER) AS spend_score
FROM r
"""


def recommendations(tables: LoyaltyTables, k: int = RECOMMENDED) -> DataFrame:
    """Up to ``k`` menu products for each customer that they never bought, but customers like them did.

    Products are similar by how many customers bought both. A product's score is the sum of its
    similarities to what the customer bought, to 6 decimals; equal scores go by product id.
    """
    menu = tables.menu.select("product_id", "product_name")
    bought = tables.purchases.join(menu.select("product_id"), "product_id")
    customers = bought.groupBy(KEY).agg(F.array_sort(F.collect_set("product_id")).alias("products"))
    sets = customers.groupBy("products").agg(F.count(F.lit(1)).alias("customers"))
    pairs = (
        sets.select("products", "customers", F.explode("products").alias("a"))
        .select("customers", "a", F.explode("products").alias("b"))
        .groupBy("a", "b")
        .agg(F.sum("customers").alias("both"))
    )
    single = pairs.where("a = b")
    for side in ("a", "b"):
        pairs = pairs.join(single.select(F.col("a").alias(side), F.col("both").alias(f"all_{side}")), side)
    similar = pairs.where("a != b").select("a", "b", (F.col("both") / F.sqrt(F.col("all_a").cast("double") * F.col("all_b"))).alias("similarity"))
    scores = (
        sets.select("products", F.explode("products").alias("a"))
        .join(similar, "a")
        .where(~F.array_contains("products", F.col("b")))
        .groupBy("products", "b")
        .agg(round_half_up(F.sum("similarity"), 6).alias("score"))
        .where("score > 0")
    )
    best = Window.partitionBy("products").orderBy(F.desc("score"), "b")
    ranked = scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    named = ranked.join(menu, F.col("b") == F.col("product_id"))
    return customers.join(named, "products").select(KEY, "rank", "product_id", "product_name", "score")


def recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommendations(load(spark, data_dir))


RECOMMENDATIONS_SQL = """
WITH v AS (SELECT DISTINCT customer_id, product_id FROM diner_purchases JOIN diner_menu USING (product_id)),
n AS (SELECT product_id, COUNT(*) AS n FROM v GROUP BY 1),
s AS (SELECT a.product_id AS a, b.product_id AS b, COUNT(*) / sqrt(CAST(any_value(na.n) AS DOUBLE) * any_value(nb.n)) AS similarity
      FROM v a JOIN v b USING (customer_id) JOIN n na ON na.product_id = a.product_id JOIN n nb ON nb.product_id = b.product_id
      WHERE a.product_id <> b.product_id GROUP BY 1, 2),
t AS (SELECT customer_id, b AS product_id, CAST(round(CAST(SUM(similarity) AS DECIMAL(38, 9)), 6) AS DOUBLE) AS score
      FROM v JOIN s ON s.a = v.product_id WHERE (customer_id, b) NOT IN (SELECT (customer_id, product_id) FROM v) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS k FROM t WHERE score > 0)
SELECT customer_id, CAST(k AS INTEGER) AS rank, product_id, product_name, score FROM r JOIN diner_menu USING (product_id) WHERE k <= 3
"""
