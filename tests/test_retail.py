"""Retail jobs against their DuckDB statements, plus hand-built edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import assert_same_rows, data_dir, duck
from tillroll.plans import retail as R
from tillroll.sources import SCHEMAS, read_stored

ORACLES = [
    (R.scan, R.SCAN_SQL),
    (R.clean_sales_job, R.CLEAN_SALES_SQL),
    (R.weekday_job, R.WEEKDAY_SQL),
    (R.missing_weeks_job, R.MISSING_WEEKS_SQL),
    (R.yearly_transactions_job, R.YEARLY_TRANSACTIONS_SQL),
    (R.region_month_sales_job, R.REGION_MONTH_SALES_SQL),
    (R.platform_transactions_job, R.PLATFORM_TRANSACTIONS_SQL),
    (R.platform_share_job, R.PLATFORM_SHARE_SQL),
    (R.demographic_share_job, R.DEMOGRAPHIC_SHARE_SQL),
    (R.top_segment_job, R.TOP_SEGMENT_SQL),
    (R.transaction_size_job, R.TRANSACTION_SIZE_SQL),
    (R.baseline_week_job, R.BASELINE_WEEK_SQL),
    (R.impact_4w_job, R.IMPACT_4W_SQL),
    (R.impact_12w_job, R.IMPACT_12W_SQL),
    (R.impact_all_years_job, R.IMPACT_ALL_YEARS_SQL),
    (R.impact_years_4w_job, R.IMPACT_YEARS_4W_SQL),
    (R.impact_years_12w_job, R.IMPACT_YEARS_12W_SQL),
    (R.impact_by_dimension_job, R.IMPACT_BY_DIMENSION_SQL),
    (R.impact_ordinal_week_job, R.IMPACT_ORDINAL_WEEK_SQL),
]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_matches_duckdb(spark, table_set, job, sql):
    path = data_dir(table_set)
    assert_same_rows(job(spark, path), duck(path), sql)


def _raw(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["weekly_sales_raw"])


def test_typed_sales_bands_dates_and_quarantine(spark):
    raw = _raw(
        spark,
        [
            ("6/4/20", "ASIA", "Retail", "C1", "New", 3, 10),
            ("15/6/20", "ASIA", "Online", "F4", "Guest", 4, 30),
            ("1/4/18", "OCEANIA", "Retail", "null", "New", 2, 7),
            ("1/4/18", "OCEANIA", "Retail", None, "New", 2, 7),
            ("1/4/18", "OCEANIA", "Retail", "", "Existing", 0, 7),
            ("31/2/20", "ASIA", "Retail", "C3", "New", 1, 1),  # no such day: set aside
        ],
    )
    got = sorted(
        ((r.week_date, r.week_number, r.age_band, r.demographic, r.avg_transaction) for r in R.typed_sales(raw).collect()),
        key=repr,
    )
    assert got == sorted([
        (dt.date(2018, 4, 1), 13, "unknown", "unknown", None),
        (dt.date(2018, 4, 1), 13, "unknown", "unknown", 3),
        (dt.date(2018, 4, 1), 13, "unknown", "unknown", 3),
        (dt.date(2020, 4, 6), 15, "Young Adults", "Couples", 3),
        (dt.date(2020, 6, 15), 25, "Retirees", "Families", 7),
        (None, None, "Retirees", "Couples", 1),
    ], key=repr)
    from tillroll.sources.sinks import replace_with_quarantine
    from pyspark.sql import functions as F

    valid, rejected = replace_with_quarantine(
        R.typed_sales(raw), "test_retail_clean", F.when(F.col("week_date").isNull(), "unreadable_date"),
        partition_by=["calendar_year"],
    )
    assert valid.count() == 5
    assert [r.reason for r in rejected.collect()] == ["unreadable_date"]
    assert read_stored(spark, "test_retail_clean").count() == 6


def test_impact_signs_and_zero_before(spark):
    # 2020: week 24 holds 100 of sales, week 25 holds 150; 2019 has nothing before the change.
    raw = _raw(
        spark,
        [
            ("8/6/20", "ASIA", "Retail", "C1", "New", 1, 100),
            ("15/6/20", "ASIA", "Retail", "C1", "New", 1, 150),
            ("17/6/19", "ASIA", "Retail", "C1", "New", 1, 80),
        ],
    )
    sales = R.clean_sales(raw)
    (four,) = R.impact(sales, 4).collect()
    assert (four.absolute_change, four.percent_change) == (-50, 50.0)
    (flipped,) = R.impact(sales, 4, after_minus_before=True).collect()
    assert flipped.absolute_change == 50
    years = {(r.year, r.time_period_weeks): (r.absolute_change, r.percent_change) for r in R.impact_all_years(sales).collect()}
    assert years == {(2020, 4): (50, 50.0), (2020, 12): (50, 50.0), (2019, 4): (80, None), (2019, 12): (80, None)} | {
        (2018, 4): (0, None),
        (2018, 12): (0, None),
    }
    (nothing,) = R.impact(sales.where("calendar_year = 2019"), 12).collect()
    assert (nothing.absolute_change, nothing.percent_change) == (0, None)


def test_impact_by_dimension_keeps_null_values(spark):
    raw = _raw(
        spark,
        [
            ("8/6/20", "ASIA", "Retail", "C1", "New", 1, 100),
            ("15/6/20", "ASIA", "Online", "F2", "Guest", 1, 40),
        ],
    )
    got = {(r.dimension, r.value): (r.before_sales, r.after_sales) for r in R.impact_by_dimension(R.clean_sales(raw)).collect()}
    assert got[("region", "ASIA")] == (100, 40)
    assert got[("platform", "Retail")] == (100, 0)
    assert got[("platform", "Online")] == (0, 40)
    assert got[("age_band", "Middle Aged")] == (0, 40)
    assert len(got) == 1 + 2 + 2 + 2 + 2


def test_weekday_uses_day_of_month_rule(spark):
    raw = _raw(spark, [("7/4/20", "A", "Retail", "C1", "New", 1, 1), ("8/4/20", "A", "Retail", "C1", "New", 1, 1)])
    got = {r.week_date: r.day_of_week for r in R.weekday(R.clean_sales(raw)).collect()}
    assert got == {dt.date(2020, 4, 7): "Sunday", dt.date(2020, 4, 8): "Monday"}
    real = {r.week_date: r.day_of_week for r in R.weekday(R.clean_sales(raw), calendar=True).collect()}
    assert real == {dt.date(2020, 4, 7): "Tuesday", dt.date(2020, 4, 8): "Wednesday"}


def test_reports_over_stored_sales_prune_years_and_agree(spark):
    path = data_dir("sf0.01")
    stored = R.clean_sales_job(spark, path)
    report = R.impact(stored, 12)
    plan = report._jdf.queryExecution().executedPlan().toString()
    partition_filters = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "calendar_year" in partition_filters
    assert [tuple(r) for r in report.collect()] == [tuple(r) for r in R.impact_12w_job(spark, path).collect()]
