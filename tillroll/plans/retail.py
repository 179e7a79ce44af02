"""Weekly retail sales: cleaning, calendar reports, shares and before/after impact of a change.

Input: ``weekly_sales_raw`` (pre-aggregated weekly rows, no key, dates as day-first short text,
very uneven regions and platforms).

Plan shape: the date text is parsed once into a typed frame (``typed_sales``); every report is
a grouped sum over it, combined map-side, so a dominant region or platform is reduced before
the shuffle. Shares divide group totals by a window total over the aggregated rows only. The
before/after reports reduce rows to per-week totals first and fan each total out to the spans
it belongs to, so all spans and years come from one scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import (
    day_mod_7_label,
    month_name,
    null_if_missing,
    ratio_half_up,
    short_day_first_date,
    trunc_div,
)
from tillroll.operators import before_after, missing_periods, share_of_total, top_k
from tillroll.sources import read_table, replace_table, replace_with_quarantine

# Age band by the last character of the segment code.
AGE_BANDS = {"1": "Young Adults", "2": "Middle Aged", "3": "Retirees", "4": "Retirees"}
# Demographic by the first character of the segment code.
DEMOGRAPHICS = {"C": "Couples", "F": "Families"}
UNKNOWN = "unknown"
# The packaging change: its date, its ISO week and the years compared around it.
CHANGE_DATE = dt.date(2020, 6, 15)
CHANGE_WEEK = 25
CHANGE_YEAR = 2020
IMPACT_YEARS = (2018, 2019, 2020)
SPANS = (4, 12)
WEEKS_IN_YEAR = 52
DIMENSIONS = ("region", "platform", "age_band", "demographic", "customer_type")

CLEAN_COLUMNS = [
    "week_date",
    "week_number",
    "month_number",
    "calendar_year",
    "region",
    "platform",
    "segment",
    "age_band",
    "demographic",
    "customer_type",
    "transactions",
    "sales",
    "avg_transaction",
]


def load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``weekly_sales_raw`` with its declared schema."""
    return read_table(spark, data_dir, "weekly_sales_raw")


def _code_lookup(codes: dict[str, str], char: Column) -> Column:
    parts = []
    for k, v in codes.items():
        parts += [F.lit(k), F.lit(v)]
    return F.coalesce(F.element_at(F.create_map(*parts), char), F.lit(UNKNOWN))


def age_band(segment: Column) -> Column:
    """Age band from the segment's last character; 'unknown' otherwise or when NULL."""
    return _code_lookup(AGE_BANDS, F.substring(segment, -1, 1))


def demographic(segment: Column) -> Column:
    """Demographic from the segment's first character; 'unknown' otherwise or when NULL."""
    return _code_lookup(DEMOGRAPHICS, F.substring(segment, 1, 1))


def typed_sales(raw: DataFrame, week: str = "iso", clean_segment: bool = False) -> DataFrame:
    """Raw rows with the date read and calendar fields, bands and sales per transaction added.

    ``week`` is ``'iso'`` (ISO week number) or ``'ordinal'`` (7-day blocks from 1 January).
    ``clean_segment=True`` turns the missing-segment markers ('null', '') into NULL; by default
    the segment text is kept as stored. Rows whose date cannot be read keep a NULL
    ``week_date``; ``clean_sales_job`` sets them aside.
    """
    if week not in ("iso", "ordinal"):
        raise ValueError(f"week must be 'iso' or 'ordinal', not {week!r}")
    day = short_day_first_date("week_date")
    week_number = F.weekofyear(day) if week == "iso" else F.floor((F.dayofyear(day) - 1) / 7) + 1
    segment = null_if_missing("segment") if clean_segment else F.col("segment")
    return raw.select(
        day.alias("week_date"),
        week_number.cast("int").alias("week_number"),
        F.month(day).cast("int").alias("month_number"),
        F.year(day).cast("int").alias("calendar_year"),
        "region",
        "platform",
        segment.alias("segment"),
        age_band(segment).alias("age_band"),
        demographic(segment).alias("demographic"),
        "customer_type",
        "transactions",
        "sales",
        trunc_div("sales", "transactions").alias("avg_transaction"),
    )


def clean_sales(raw: DataFrame) -> DataFrame:
    """Typed rows with a readable date."""
    return typed_sales(raw).where(F.col("week_date").isNotNull())


def clean_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the typed rows partitioned by year; rows with an unreadable date go to quarantine."""
    typed = typed_sales(load(spark, data_dir))
    reason = F.when(F.col("week_date").isNull(), F.lit("unreadable_date"))
    valid, _ = replace_with_quarantine(typed, "retail_clean_sales", reason, data_dir, partition_by=["calendar_year"])
    return valid.select(*CLEAN_COLUMNS)


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_sales(load(spark, data_dir))


_SQL_BASE = """
WITH raw AS (SELECT *, CAST(try_strptime(trim(week_date), '%d/%m/%y') AS DATE) AS d FROM weekly_sales_raw),
clean AS (
  SELECT d AS week_date, CAST(week(d) AS INTEGER) AS week_number, CAST(month(d) AS INTEGER) AS month_number,
         CAST(year(d) AS INTEGER) AS calendar_year, region, platform, segment,
         CASE right(segment, 1) WHEN '1' THEN 'Young Adults' WHEN '2' THEN 'Middle Aged'
              WHEN '3' THEN 'Retirees' WHEN '4' THEN 'Retirees' ELSE 'unknown' END AS age_band,
         CASE left(segment, 1) WHEN 'C' THEN 'Couples' WHEN 'F' THEN 'Families' ELSE 'unknown' END AS demographic,
         customer_type, transactions, sales,
         CAST(CASE WHEN transactions <> 0 THEN sales // transactions END AS BIGINT) AS avg_transaction
  FROM raw WHERE d IS NOT NULL
)
"""


def _sql_half_up(num: str, den: str, scale: int, factor: int = 1) -> str:
    unit = 10**scale
    q = f"((2 * {factor * unit} * ABS({num}) + ABS({den})) // (2 * ABS({den})))"
    return f"CASE WHEN ({den}) <> 0 THEN CAST(SIGN({num}) * SIGN({den}) * {q} AS DOUBLE) / {unit} END"


CLEAN_SALES_SQL = _SQL_BASE + "SELECT * FROM clean"


# --- previews and calendar ---------------------------------------------------------------------


def scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rows (schema checked), register the view and preview ten in full-row order."""
    raw = load(spark, data_dir)
    raw.createOrReplaceTempView("weekly_sales_raw")
    return top_k(raw, [F.col(c).asc_nulls_first() for c in raw.columns], k=10)


SCAN_SQL = """
SELECT * FROM weekly_sales_raw
ORDER BY week_date NULLS FIRST, region NULLS FIRST, platform NULLS FIRST, segment NULLS FIRST,
         customer_type NULLS FIRST, transactions NULLS FIRST, sales NULLS FIRST
LIMIT 10
"""


def weekday(sales: DataFrame, calendar: bool = False) -> DataFrame:
    """Each distinct date with a weekday label by day of month mod 7 (``calendar=True``: the
    real weekday)."""
    dates = sales.select("week_date").distinct()
    label = F.date_format("week_date", "EEEE") if calendar else day_mod_7_label("week_date")
    return dates.select("week_date", label.alias("day_of_week"))


def weekday_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekday(_sales(spark, data_dir))


WEEKDAY_SQL = _SQL_BASE + """
SELECT DISTINCT week_date,
       CASE day(week_date) % 7 WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday' WHEN 3 THEN 'Wednesday'
            WHEN 4 THEN 'Thursday' WHEN 5 THEN 'Friday' WHEN 6 THEN 'Saturday' ELSE 'Sunday' END AS day_of_week
FROM clean
"""


def missing_weeks(sales: DataFrame) -> DataFrame:
    """Week numbers 1-52 with no row in any year."""
    return missing_periods(sales, "week_number", 1, WEEKS_IN_YEAR, out="week")


def missing_weeks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_weeks(_sales(spark, data_dir))


MISSING_WEEKS_SQL = _SQL_BASE + """
SELECT CAST(w AS INTEGER) AS week FROM range(1, 53) t(w)
WHERE w NOT IN (SELECT week_number FROM clean)
"""


def baseline_week(sales: DataFrame, change: dt.date = CHANGE_DATE) -> DataFrame:
    """ISO week number of the change date, if any row carries it."""
    return sales.where(F.col("week_date") == F.lit(change)).select(F.col("week_number").alias("baseline_week")).distinct()


def baseline_week_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return baseline_week(_sales(spark, data_dir))


BASELINE_WEEK_SQL = _SQL_BASE + "SELECT DISTINCT week_number AS baseline_week FROM clean WHERE week_date = DATE '2020-06-15'"


# --- totals and shares -------------------------------------------------------------------------


def _total(col: str, out: str) -> Column:
    return F.sum(col).cast("long").alias(out)


def yearly_transactions(sales: DataFrame) -> DataFrame:
    return sales.groupBy("calendar_year").agg(_total("transactions", "total_transactions"))


def yearly_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total transactions per calendar year."""
    return yearly_transactions(_sales(spark, data_dir))


YEARLY_TRANSACTIONS_SQL = _SQL_BASE + """
SELECT calendar_year, CAST(SUM(transactions) AS BIGINT) AS total_transactions FROM clean GROUP BY 1
"""


def region_month_sales(sales: DataFrame, by_year: bool = False) -> DataFrame:
    """Sales per region and month number, years merged unless ``by_year=True``."""
    keys = ["region", "calendar_year", "month_number"] if by_year else ["region", "month_number"]
    return sales.groupBy(*keys).agg(_total("sales", "total_sales"))


def region_month_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_month_sales(_sales(spark, data_dir))


REGION_MONTH_SALES_SQL = _SQL_BASE + """
SELECT region, month_number, CAST(SUM(sales) AS BIGINT) AS total_sales FROM clean GROUP BY 1, 2
"""


def platform_transactions(raw: DataFrame) -> DataFrame:
    """Transactions per platform as stored (no date needed, so read from the raw rows)."""
    return raw.groupBy("platform").agg(_total("transactions", "total_count_of_transactions"))


def platform_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return platform_transactions(load(spark, data_dir))


PLATFORM_TRANSACTIONS_SQL = """
SELECT platform, CAST(SUM(transactions) AS BIGINT) AS total_count_of_transactions
FROM weekly_sales_raw GROUP BY platform
"""


def platform_share(sales: DataFrame, by_year: bool = False) -> DataFrame:
    """Each platform's percent of a month's sales (month name, years merged unless
    ``by_year=True``), 2 decimals."""
    month = [F.col("calendar_year"), month_name("week_date").alias("month_name")] if by_year else [
        month_name("week_date").alias("month_name")
    ]
    within = ["calendar_year", "month_name"] if by_year else ["month_name"]
    totals = sales.groupBy(*month, "platform").agg(F.sum("sales").alias("_s"))
    shared = share_of_total(totals, "_s", within=within, out="percentage_of_sales")
    return shared.drop("_s")


def platform_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return platform_share(_sales(spark, data_dir))


PLATFORM_SHARE_SQL = _SQL_BASE + f""",
t AS (SELECT strftime(week_date, '%B') AS month_name, platform, SUM(sales) AS s FROM clean GROUP BY 1, 2)
SELECT month_name, platform, {_sql_half_up("s", "SUM(s) OVER (PARTITION BY month_name)", 2, 100)} AS percentage_of_sales
FROM t
"""


def demographic_share(sales: DataFrame) -> DataFrame:
    """Each demographic's percent of a year's sales, 'unknown' included, 2 decimals."""
    totals = sales.groupBy("calendar_year", "demographic").agg(F.sum("sales").alias("_s"))
    return share_of_total(totals, "_s", within=["calendar_year"], out="percentage_of_sales").drop("_s")


def demographic_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return demographic_share(_sales(spark, data_dir))


DEMOGRAPHIC_SHARE_SQL = _SQL_BASE + f""",
t AS (SELECT calendar_year, demographic, SUM(sales) AS s FROM clean GROUP BY 1, 2)
SELECT calendar_year, demographic,
       {_sql_half_up("s", "SUM(s) OVER (PARTITION BY calendar_year)", 2, 100)} AS percentage_of_sales
FROM t
"""


def top_segment(sales: DataFrame, platform: str | None = None) -> DataFrame:
    """The known (age band, demographic) with the most sales; ties to the first pair by name.

    ``platform`` limits the rows to one platform (all platforms by default).
    """
    known = sales.where((F.col("age_band") != UNKNOWN) & (F.col("demographic") != UNKNOWN))
    if platform is not None:
        known = known.where(F.col("platform") == platform)
    totals = known.groupBy("age_band", "demographic").agg(_total("sales", "total_sales"))
    return top_k(totals, [F.col("total_sales").desc(), F.col("age_band").asc(), F.col("demographic").asc()], k=1)


def top_segment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_segment(_sales(spark, data_dir))


TOP_SEGMENT_SQL = _SQL_BASE + """
SELECT age_band, demographic, CAST(SUM(sales) AS BIGINT) AS total_sales FROM clean
WHERE age_band <> 'unknown' AND demographic <> 'unknown'
GROUP BY 1, 2 ORDER BY total_sales DESC, age_band, demographic LIMIT 1
"""


def transaction_size(sales: DataFrame, exact: bool = False) -> DataFrame:
    """Sum of sales over sum of transactions per year and platform, truncated to a whole number;
    ``exact=True`` gives the ratio rounded half up to 2 decimals instead."""
    totals = sales.groupBy("calendar_year", "platform").agg(F.sum("sales").alias("_s"), F.sum("transactions").alias("_t"))
    size = ratio_half_up("_s", "_t", scale=2) if exact else trunc_div("_s", "_t")
    return totals.select("calendar_year", "platform", size.alias("avg_transaction_size"))


def transaction_size_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return transaction_size(_sales(spark, data_dir))


TRANSACTION_SIZE_SQL = _SQL_BASE + """
SELECT calendar_year, platform,
       CAST(CASE WHEN SUM(transactions) <> 0 THEN SUM(sales) // SUM(transactions) END AS BIGINT) AS avg_transaction_size
FROM clean GROUP BY 1, 2
"""


# --- before/after impact -----------------------------------------------------------------------


def _change(after_minus_before: bool) -> tuple[Column, Column]:
    before, after = F.col("before").cast("long"), F.col("after").cast("long")
    absolute = (after - before) if after_minus_before else (before - after)
    percent = ratio_half_up(after - before, before, scale=2, factor=100)
    return absolute.alias("absolute_change"), percent.alias("percent_change")


def impact(sales: DataFrame, weeks: int, year: int = CHANGE_YEAR, after_minus_before: bool = False) -> DataFrame:
    """Sales of ``year`` in the ``weeks`` ISO weeks before and from the change week.

    By default the absolute change is before minus after (the sign the business report used);
    ``after_minus_before=True`` flips it. The percent is always (after - before) / before.
    """
    spans = before_after(sales, "calendar_year", "week_number", "sales", CHANGE_WEEK, [weeks], years=[year])
    return spans.select(*_change(after_minus_before))


def impact_4w_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """2020 sales in the 4 weeks before the change week against the 4 weeks from it."""
    return impact(_sales(spark, data_dir), 4)


def impact_12w_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """2020 sales in the 12 weeks before the change week against the 12 weeks from it."""
    return impact(_sales(spark, data_dir), 12)


def _sql_impact(lo: int, hi: int, sign: str) -> str:
    return _SQL_BASE + f""",
t AS (
  SELECT SUM(CASE WHEN week_number BETWEEN {lo} AND 24 THEN sales ELSE 0 END) AS b,
         SUM(CASE WHEN week_number BETWEEN 25 AND {hi} THEN sales ELSE 0 END) AS a
  FROM clean WHERE calendar_year = 2020
)
SELECT CAST({sign} AS BIGINT) AS absolute_change, {_sql_half_up("a - b", "b", 2, 100)} AS percent_change FROM t
"""


IMPACT_4W_SQL = _sql_impact(21, 28, "b - a")
IMPACT_12W_SQL = _sql_impact(13, 36, "b - a")


def impact_all_years(sales: DataFrame, years=IMPACT_YEARS, spans=SPANS) -> DataFrame:
    """Before/after sales around the change week for each year and span, after minus before."""
    table = before_after(sales, "calendar_year", "week_number", "sales", CHANGE_WEEK, list(spans), years=list(years))
    return table.select(
        F.col("calendar_year").cast("int").alias("year"),
        F.col("span").cast("int").alias("time_period_weeks"),
        *_change(after_minus_before=True),
    )


def impact_all_years_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the year-by-span impact table and store it, replacing an earlier run."""
    return replace_table(impact_all_years(_sales(spark, data_dir)), "retail_impact_all_years", data_dir)


def impact_years_4w_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 4-week rows of the year-by-span impact table, by year."""
    return impact_all_years(_sales(spark, data_dir), spans=(4,)).orderBy("year")


def impact_years_12w_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 12-week rows of the year-by-span impact table, by year."""
    return impact_all_years(_sales(spark, data_dir), spans=(12,)).orderBy("year")


def _sql_years(spans: str) -> str:
    return _SQL_BASE + f""",
k AS (SELECT * FROM (VALUES {spans}) v(k)),
t AS (
  SELECT y, k,
         COALESCE(SUM(CASE WHEN week_number BETWEEN 25 - k AND 24 THEN sales ELSE 0 END), 0) AS b,
         COALESCE(SUM(CASE WHEN week_number BETWEEN 25 AND 24 + k THEN sales ELSE 0 END), 0) AS a
  FROM (SELECT * FROM (VALUES (2018), (2019), (2020)) v(y)) years CROSS JOIN k LEFT JOIN clean ON calendar_year = y
  GROUP BY 1, 2
)
SELECT CAST(y AS INTEGER) AS year, CAST(k AS INTEGER) AS time_period_weeks, CAST(a - b AS BIGINT) AS absolute_change,
       {_sql_half_up("a - b", "b", 2, 100)} AS percent_change
FROM t
"""


IMPACT_ALL_YEARS_SQL = _sql_years("(4), (12)")
IMPACT_YEARS_4W_SQL = _sql_years("(4)")
IMPACT_YEARS_12W_SQL = _sql_years("(12)")


def impact_ordinal_week(raw: DataFrame, years=IMPACT_YEARS, spans=SPANS) -> DataFrame:
    """The all-years before/after table with weeks as 7-day blocks from 1 January.

    The change falls in ordinal week ``(day of year - 1) div 7 + 1`` of its date (24 for
    2020-06-15); each year is compared around that week, after minus before.
    """
    typed = typed_sales(raw, week="ordinal").where(F.col("week_date").isNotNull())
    change_week = (CHANGE_DATE.timetuple().tm_yday - 1) // 7 + 1
    table = before_after(typed, "calendar_year", "week_number", "sales", change_week, list(spans), years=list(years))
    return table.select(
        F.col("calendar_year").cast("int").alias("year"),
        F.col("span").cast("int").alias("time_period_weeks"),
        *_change(after_minus_before=True),
    )


def impact_ordinal_week_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return impact_ordinal_week(load(spark, data_dir))


IMPACT_ORDINAL_WEEK_SQL = f"""
WITH raw AS (SELECT *, CAST(try_strptime(trim(week_date), '%d/%m/%y') AS DATE) AS d FROM weekly_sales_raw),
w AS (SELECT year(d) AS y, (dayofyear(d) - 1) // 7 + 1 AS wk, sales FROM raw WHERE d IS NOT NULL),
k AS (SELECT * FROM (VALUES (4), (12)) v(k)),
t AS (
  SELECT y, k,
         SUM(CASE WHEN wk BETWEEN 24 - k AND 23 THEN sales ELSE 0 END) AS b,
         SUM(CASE WHEN wk BETWEEN 24 AND 23 + k THEN sales ELSE 0 END) AS a
  FROM w, k WHERE y IN (2018, 2019, 2020) AND wk BETWEEN 24 - k AND 23 + k
  GROUP BY 1, 2
)
SELECT CAST(y AS INTEGER) AS year, CAST(k AS INTEGER) AS time_period_weeks, CAST(a - b AS BIGINT) AS absolute_change,
       {_sql_half_up("a - b", "b", 2, 100)} AS percent_change
FROM t
"""


def impact_by_dimension(sales: DataFrame, weeks: int = 12, year: int = CHANGE_YEAR) -> DataFrame:
    """Before/after sales of ``year`` per value of each business dimension, after minus before.

    Rows are first reduced to weekly totals per combination of the five dimensions, then each
    total is stacked once per dimension, so the fan-out multiplies aggregated rows, not facts.
    """
    lo, hi = CHANGE_WEEK - weeks, CHANGE_WEEK + weeks - 1
    rows = sales.where((F.col("calendar_year") == year) & F.col("week_number").between(lo, hi))
    combos = rows.groupBy("calendar_year", "week_number", *DIMENSIONS).agg(F.sum("sales").alias("sales"))
    stacked = combos.select(
        "calendar_year",
        "week_number",
        "sales",
        F.explode(
            F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in DIMENSIONS])
        ).alias("_dim"),
    ).select("calendar_year", "week_number", "sales", "_dim.dimension", "_dim.value")
    table = before_after(
        stacked, "calendar_year", "week_number", "sales", CHANGE_WEEK, [weeks], years=[year], by=["dimension", "value"]
    )
    before, after = F.col("before").cast("long"), F.col("after").cast("long")
    return table.select(
        "dimension",
        "value",
        before.alias("before_sales"),
        after.alias("after_sales"),
        (after - before).alias("absolute_change"),
        ratio_half_up(after - before, before, scale=2, factor=100).alias("percent_change"),
    )


def impact_by_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return impact_by_dimension(_sales(spark, data_dir))


IMPACT_BY_DIMENSION_SQL = _SQL_BASE + f""",
s AS (
  SELECT 'region' AS dimension, region AS value, week_number, sales FROM clean WHERE calendar_year = 2020
  UNION ALL SELECT 'platform', platform, week_number, sales FROM clean WHERE calendar_year = 2020
  UNION ALL SELECT 'age_band', age_band, week_number, sales FROM clean WHERE calendar_year = 2020
  UNION ALL SELECT 'demographic', demographic, week_number, sales FROM clean WHERE calendar_year = 2020
  UNION ALL SELECT 'customer_type', customer_type, week_number, sales FROM clean WHERE calendar_year = 2020
), t AS (
  SELECT dimension, value,
         SUM(CASE WHEN week_number BETWEEN 13 AND 24 THEN sales ELSE 0 END) AS b,
         SUM(CASE WHEN week_number BETWEEN 25 AND 36 THEN sales ELSE 0 END) AS a
  FROM s WHERE week_number BETWEEN 13 AND 36 GROUP BY 1, 2
)
SELECT dimension, value, CAST(b AS BIGINT) AS before_sales, CAST(a AS BIGINT) AS after_sales,
       CAST(a - b AS BIGINT) AS absolute_change, {_sql_half_up("a - b", "b", 2, 100)} AS percent_change
FROM t
"""


def impact_drivers(sales: DataFrame, weeks: int = 12, year: int = CHANGE_YEAR) -> DataFrame:
    """Why the sales of each business area changed: by more or fewer transactions, or by their size.

    The first effect is what the transactions alone would have changed at the old sales per transaction,
    rounded half up; the second is the rest. Without transactions before, the first is the whole change.
    """
    week = F.col("week_number")
    rows = sales.where((F.col("calendar_year") == year) & week.between(CHANGE_WEEK - weeks, CHANGE_WEEK + weeks - 1))
    sums = {
        f"{side}_{c}": F.sum(F.when(there, F.col(c)).otherwise(0)).cast("long")
        for side, there in (("before", week < CHANGE_WEEK), ("after", week >= CHANGE_WEEK))
        for c in ("sales", "transactions")
    }
    areas = rows.groupBy(*DIMENSIONS).agg(*(v.alias(n) for n, v in sums.items()))
    change = F.col("after_sales") - F.col("before_sales")
    more = (F.col("after_transactions") - F.col("before_transactions")).cast("decimal(19,0)")
    effect = ratio_half_up(more * F.col("before_sales").cast("decimal(19,0)"), "before_transactions", scale=0).cast("long")
    by_transactions = F.coalesce(effect, change)
    return areas.select(
        *DIMENSIONS, "before_sales", "after_sales", by_transactions.alias("transactions_effect"), (change - by_transactions).alias("size_effect")
    )


def impact_drivers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return impact_drivers(_sales(spark, data_dir))


IMPACT_DRIVERS_SQL = _SQL_BASE + """,
t AS (
  SELECT region, platform, age_band, demographic, customer_type,
         CAST(SUM(CASE WHEN week_number < 25 THEN sales ELSE 0 END) AS HUGEINT) AS sb,
         CAST(SUM(CASE WHEN week_number >= 25 THEN sales ELSE 0 END) AS HUGEINT) AS sa,
         CAST(SUM(CASE WHEN week_number < 25 THEN transactions ELSE 0 END) AS HUGEINT) AS tb,
         CAST(SUM(CASE WHEN week_number >= 25 THEN transactions ELSE 0 END) AS HUGEINT) AS ta
  FROM clean WHERE calendar_year = 2020 AND week_number BETWEEN 13 AND 36 GROUP BY ALL
),
e AS (SELECT *, CASE WHEN tb = 0 THEN sa - sb
                     ELSE SIGN(ta - tb) * SIGN(sb) * ((2 * ABS((ta - tb) * sb) + tb) // (2 * tb)) END AS by_transactions FROM t)
SELECT region, platform, age_band, demographic, customer_type, CAST(sb AS BIGINT) AS before_sales, CAST(sa AS BIGINT) AS after_sales,
       CAST(by_transactions AS BIGINT) AS transactions_effect, CAST(sa - sb - by_transactions AS BIGINT) AS size_effect
FROM e
"""
