"""Reports on how accounts, customers, sales and deliveries develop, against their DuckDB statements."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import assert_same_rows, data_dir, duck
from tillroll.plans import delivery, ledger_trends, loyalty_offers, retail, subscriptions
from tillroll.sources import SCHEMAS

JOBS = {
    "node_stays": (ledger_trends.node_stays_job, ledger_trends.NODE_STAYS_SQL),
    "overdraft_periods": (ledger_trends.overdraft_periods_job, ledger_trends.OVERDRAFT_PERIODS_SQL),
    "storage_forecast": (ledger_trends.storage_forecast_job, ledger_trends.STORAGE_FORECAST_SQL),
    "customer_scores": (loyalty_offers.customer_scores_job, loyalty_offers.CUSTOMER_SCORES_SQL),
    "recommendations": (loyalty_offers.recommendations_job, loyalty_offers.RECOMMENDATIONS_SQL),
    "impact_drivers": (retail.impact_drivers_job, retail.IMPACT_DRIVERS_SQL),
    "peak_load": (delivery.peak_load_job, delivery.PEAK_LOAD_SQL),
    "revenue_movement": (subscriptions.revenue_movement_job, subscriptions.REVENUE_MOVEMENT_SQL),
}


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_duckdb(spark, table_set, name):
    job, sql = JOBS[name]
    path = data_dir(table_set)
    assert_same_rows(job(spark, path), duck(path), sql)


D = dt.date


def test_overdrafts_end_the_day_before_money_comes_in_and_last_until_then(spark):
    rows = [
        (1, 7, D(2020, 1, 1), "purchase", 5),
        (2, 7, D(2020, 1, 3), "purchase", 10),
        (3, 7, D(2020, 1, 6), "deposit", 15),
        (4, 7, D(2020, 1, 8), "withdrawal", 1),
        (5, 8, D(2020, 1, 10), "deposit", None),
    ]
    found = ledger_trends.overdraft_periods(spark.createDataFrame(rows, SCHEMAS["account_txns"])).orderBy("start_date").collect()
    assert [tuple(r) for r in found] == [(7, D(2020, 1, 1), D(2020, 1, 5), 5, -15), (7, D(2020, 1, 8), None, 3, -1)]


def test_runs_that_touch_do_not_overlap_and_count_in_every_hour(spark):
    runs = [
        (1, 1, "2020-01-01 10:50:00", "3km", "20 minutes", None, None),
        (2, 2, "2020-01-01 11:10:00", "3", "5", "", None),
        (3, 2, "2020-01-01 11:05:00", "null", "30", "", None),
    ]
    found = delivery.peak_load(spark.createDataFrame(runs, SCHEMAS["courier_runs"])).orderBy("hour_start").collect()
    assert [tuple(r) for r in found] == [(dt.datetime(2020, 1, 1, 10), 1, 1), (dt.datetime(2020, 1, 1, 11), 1, 2)]
