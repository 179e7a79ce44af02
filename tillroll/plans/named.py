"""Results and inputs that later sessions find and read by name."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans import delivery, retail
from tillroll.sources import append_rows, create_table, name_files, open_table, replace_rows, replace_table, table_path
from tillroll.sources.catalog import table_folder
from tillroll.sources.versions import read_version

# Name for later queries, and the job whose stored result it shows.
STORED = {"clean_weekly_sales": retail.clean_sales_job, "runner_ratings": delivery.ratings_table_job}
LOAD_YEAR = "load_year"


def publish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the cleaned sales and the courier ratings under names that last, name the delivery inputs
    where they lie, and return ``table_name, row_count`` of each as read by its name."""
    for name, job in STORED.items():
        replace_rows(job(spark, data_dir), name)
    for name in delivery.DeliveryTables.TABLES.values():
        name_files(spark, name, table_path(data_dir, name))
    names = [*STORED, *delivery.DeliveryTables.TABLES.values()]
    counts = [
        open_table(spark, n).agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for n in names
    ]
    return functools.reduce(DataFrame.union, counts)


def load_by_year(rows: DataFrame, name: str, source: str = "") -> DataFrame:
    """Make table ``name`` of ``rows`` by one load per value of their column ``load_year``, in order.

    Returns ``table_name, load_year, rows_added, row_count``, the last as counted in the table after
    each load. The rows are computed once and staged by year, so that each load reads only its own.
    """
    spark = rows.sparkSession
    staged = replace_table(rows, f"{name}_by_year", source, partition_by=[LOAD_YEAR])
    content = staged.drop(LOAD_YEAR)
    create_table(spark, name, content.schema)
    folder, report = table_folder(spark, name), []
    for (year,) in staged.select(LOAD_YEAR).distinct().orderBy(LOAD_YEAR).collect():
        version = append_rows(staged.where(F.col(LOAD_YEAR) == year).drop(LOAD_YEAR), name)
        added = read_version(spark, folder, version, version.folders[-1:]).select(F.lit(1).alias("added"))
        rows = read_version(spark, folder, version).select(F.lit(0).alias("added")).unionAll(added)
        report.append(
            rows.agg(
                F.lit(name).alias("table_name"),
                F.lit(year).alias(LOAD_YEAR),
                F.count_if(F.col("added") == 1).alias("rows_added"),
                F.count_if(F.col("added") == 0).alias("row_count"),
            )
        )
    none = spark.createDataFrame([], "table_name string, load_year int, rows_added long, row_count long")
    return functools.reduce(DataFrame.union, report, none)


def stored_tables_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned sales and courier ratings year by year into tables that last, and report each load."""
    sales = retail.clean_sales(retail.load(spark, data_dir))
    ratings = delivery.ratings_by_time(delivery.load(spark, data_dir))
    loads = {
        "clean_weekly_sales": sales.withColumn(LOAD_YEAR, F.col("calendar_year")),
        "runner_ratings": ratings.select(*delivery.RATING_COLUMNS, F.year("order_time").alias(LOAD_YEAR)),
    }
    return functools.reduce(DataFrame.union, (load_by_year(rows, name, data_dir) for name, rows in loads.items()))


STORED_TABLES_LOAD_SQL = """
WITH sales AS (
  SELECT 'clean_weekly_sales' AS table_name, year(try_strptime(trim(week_date), '%d/%m/%y')) AS load_year
  FROM weekly_sales_raw
),
ratings AS (
  SELECT 'runner_ratings' AS table_name, year(o.order_time) AS load_year
  FROM courier_runs r JOIN (SELECT order_id, MIN(order_time) AS order_time FROM pizza_order_lines GROUP BY 1) o
    USING (order_id)
  WHERE regexp_matches(trim(r.distance), '^[0-9]') AND r.rating BETWEEN 1 AND 5
),
loads AS (
  SELECT table_name, load_year, COUNT(*) AS n FROM (SELECT * FROM sales UNION ALL SELECT * FROM ratings)
  WHERE load_year IS NOT NULL GROUP BY ALL
)
SELECT table_name, CAST(load_year AS INTEGER) AS load_year, CAST(n AS BIGINT) AS rows_added,
       CAST(SUM(n) OVER (PARTITION BY table_name ORDER BY load_year) AS BIGINT) AS row_count
FROM loads
"""
