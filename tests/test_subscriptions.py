"""Subscription jobs against their DuckDB statements, plus hand-built edge cases."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from tests.conftest import assert_same_rows, data_dir, duck
from tillroll.plans import subscriptions as S
from tillroll.sources import SCHEMAS

ORACLES = [
    (S.scan, S.SCAN_SQL),
    (S.clean_events_job, S.CLEAN_EVENTS_SQL),
    (S.journey_job, S.JOURNEY_SQL),
    (S.customer_count_job, S.CUSTOMER_COUNT_SQL),
    (S.monthly_trials_job, S.MONTHLY_TRIALS_SQL),
    (S.events_after_year_job, S.EVENTS_AFTER_YEAR_SQL),
    (S.churn_rate_job, S.CHURN_RATE_SQL),
    (S.trial_churn_job, S.TRIAL_CHURN_SQL),
    (S.post_trial_mix_job, S.POST_TRIAL_MIX_SQL),
    (S.plan_snapshot_job, S.PLAN_SNAPSHOT_SQL),
    (S.annual_upgrades_job, S.ANNUAL_UPGRADES_SQL),
    (S.days_to_annual_job, S.DAYS_TO_ANNUAL_SQL),
    (S.avg_days_to_annual_job, S.AVG_DAYS_TO_ANNUAL_SQL),
    (S.days_to_annual_range_job, S.DAYS_TO_ANNUAL_RANGE_SQL),
    (S.upgrade_buckets_job, S.UPGRADE_BUCKETS_SQL),
    (S.downgrades_job, S.DOWNGRADES_SQL),
    (S.plan_transitions_job, S.PLAN_TRANSITIONS_SQL),
    (S.cohort_retention_job, S.COHORT_RETENTION_SQL),
]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_matches_duckdb(spark, table_set, job, sql):
    path = data_dir(table_set)
    assert_same_rows(job(spark, path), duck(path), sql)


D = dt.date


def _events(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["plan_events"])


def test_successor_stays_within_customer(spark):
    events = _events(
        spark,
        [
            (1, 0, D(2020, 1, 1)),
            (1, 0, D(2020, 1, 1)),  # loaded twice
            # customer 1 ends on a trial; customer 2 starts with churn: no cross-customer successor
            (2, 4, D(2020, 1, 2)),
            (3, 0, D(2020, 1, 1)),
            (3, 4, D(2020, 1, 8)),
            (4, 0, D(2020, 1, 1)),
            (4, 1, D(2020, 1, 8)),
        ],
    )
    (row,) = S.trial_churn(events).collect()
    assert (row.customers_churned, row.percent_of_customer_straight_after_trial) == (1, 1)
    (pct,) = S.trial_churn(events, as_percent=True).collect()
    assert pct.percent_of_customer_straight_after_trial == 25
    mix = {r.next_plan: (r.plan_count, r.percent_of_plans) for r in S.post_trial_mix(events).collect()}
    assert mix == {1: (1, 100.0)}
    with_churn = {r.next_plan: r.plan_count for r in S.post_trial_mix(events, include_churn=True).collect()}
    assert with_churn == {1: 1, 4: 1}


def test_snapshot_takes_latest_on_or_before_date(spark):
    events = _events(
        spark,
        [
            (1, 0, D(2020, 12, 20)),
            (1, 1, D(2020, 12, 27)),
            (1, 2, D(2020, 12, 31)),  # on the date: counts
            (2, 0, D(2020, 12, 1)),
            (2, 3, D(2021, 1, 1)),  # after the date: ignored
            (3, 2, D(2020, 6, 1)),
            (3, 1, D(2020, 7, 1)),  # downgrade: current plan is lower than an earlier one
            (4, 0, D(2021, 2, 1)),  # nothing on or before the date: not counted
            (5, 1, D(2020, 5, 1)),
            (5, 4, D(2020, 5, 1)),  # same day: the higher plan wins
        ],
    )
    got = {r.customer_current_plan: (r.customer_count, r.percentage_of_plans) for r in S.plan_snapshot(events).collect()}
    assert got == {2: (1, 25.0), 0: (1, 25.0), 1: (1, 25.0), 4: (1, 25.0)}


def test_downgrades_filter_before_ordering(spark):
    events = _events(
        spark,
        [
            (1, 2, D(2020, 3, 1)),
            (1, 1, D(2020, 4, 1)),
            (1, 2, D(2020, 5, 1)),
            (1, 1, D(2020, 6, 1)),  # counted twice for one customer
            (2, 2, D(2020, 12, 1)),
            (2, 3, D(2020, 12, 15)),
            (2, 1, D(2020, 12, 31)),  # dropped by the strict cut-off
            (3, 2, D(2020, 12, 30)),
            (3, 1, D(2020, 12, 31)),  # dropped, so 3's pro monthly has no successor
        ],
    )
    (row,) = S.downgrades(events).collect()
    assert row.customers_downgraded_from_pro_monthly_to_basic == 2


def test_upgrade_bucket_edges(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(d,) for d in (0, 1, 30, 31, 60, 61, 330, 331, 900)], "d int")
    got = [
        (r.d, r.label)
        for r in df.select("d", S.bucket_label(S.upgrade_bucket(F.col("d"))).alias("label")).orderBy("d").collect()
    ]
    assert got == [
        (0, "0-30 days"),
        (1, "0-30 days"),
        (30, "0-30 days"),
        (31, "30-60 days"),
        (60, "30-60 days"),
        (61, "60-90 days"),
        (330, "300-330 days"),
        (331, "330-360 days"),
        (900, "330-360 days"),
    ]


def test_days_to_annual_counts_each_restart(spark):
    events = _events(
        spark,
        [
            (1, 4, D(2019, 12, 1)),  # churn is not a first event
            (1, 0, D(2020, 1, 1)),
            (1, 3, D(2020, 1, 8)),
            (1, 3, D(2020, 1, 8)),  # loaded twice: one row
            (1, 4, D(2020, 3, 1)),
            (1, 3, D(2020, 4, 1)),
        ],
    )
    got = sorted(r.days_to_upgrade for r in S.days_to_annual(events).collect())
    assert got == [7, 91]


def test_approx_customer_count_within_five_percent(spark):
    path = data_dir("sf0.01")
    (exact,) = S.customer_count_job(spark, path).collect()
    (approx,) = S.customer_count_approx_job(spark, path).collect()
    assert abs(approx.total_customers_estimate - exact.total_customers) <= 0.05 * exact.total_customers


def test_repeated_loads_are_removed_before_the_customer_shuffle(spark):
    path = data_dir("sf0.01")
    plan = S.with_next_plan(S.load(spark, path))._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    # The distinct is aggregated map-side (a partial HashAggregate under its exchange), and the
    # window's exchange by customer moves only the deduplicated events.
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2
    by_customer = lines[exchanges[0]]
    assert re.search(r"hashpartitioning\(customer_id#\d+L, \d+\)", by_customer)
    below = "\n".join(lines[exchanges[1] + 1 :])
    assert "HashAggregate" in below


def test_repeated_loads_of_a_hot_customer_are_spread_over_tasks(spark):
    # Made-up events: customer 1 holds nearly every row, each loaded three times.
    from pyspark.sql import functions as F

    rows = [(1, i % 5, D(2020, 1, 1) + dt.timedelta(days=i)) for i in range(200)] * 3
    rows += [(2, 0, D(2020, 1, 1))]
    events = S.distinct_events(_events(spark, rows))
    # Adaptive execution would merge these tiny partitions into one; the partitioning itself is
    # what is checked here.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        hot = events.where(F.col("customer_id") == 1)
        spread = hot.select(F.spark_partition_id().alias("p")).distinct().count()
        n = hot.count()
    finally:
        spark.conf.set(key, before)
    assert spread > 1
    assert n == 200


def test_churn_is_counted_per_customer_and_defined_without_events(spark):
    events = spark.createDataFrame([], SCHEMAS["plan_events"])
    assert tuple(S.churn_rate(events).first()) == (0, None)
    assert tuple(S.trial_churn(events).first()) == (0, None)
    for report in (S.churn_rate, S.trial_churn):
        assert "Expand" not in report(events)._jdf.queryExecution().executedPlan().toString()


def test_payments_follow_due_dates_and_credit_upgrades(spark):
    # Made-up histories. 1: monthly from 31 January. 2: upgraded between two due dates. 3: upgraded on
    # a due date. 4: annual from 2019, then from 2020, with a repeated load. 5: unknown price.
    events = spark.createDataFrame(
        [
            (1, 0, D(2020, 1, 24)), (1, 1, D(2020, 1, 31)), (1, 4, D(2020, 4, 30)),
            (2, 1, D(2020, 11, 5)), (2, 2, D(2020, 11, 20)),
            (3, 1, D(2020, 10, 10)), (3, 3, D(2020, 11, 10)),
            (4, 3, D(2019, 6, 1)), (4, 3, D(2020, 6, 1)), (4, 3, D(2020, 6, 1)), (4, 9, D(2020, 7, 1)),
        ],
        SCHEMAS["plan_events"],
    )
    prices = [(1, "basic monthly", 990), (2, "pro monthly", 1990), (3, "pro annual", 19900), (4, "churn", None)]
    plans = spark.createDataFrame(prices, SCHEMAS["plans"])
    found = sorted((r.customer_id, r.payment_date, r.plan_id, r.amount_cents) for r in S.payments(events, plans).collect())
    assert found == [
        (1, D(2020, 1, 31), 1, 990), (1, D(2020, 2, 29), 1, 990), (1, D(2020, 3, 31), 1, 990),
        (2, D(2020, 11, 5), 1, 990), (2, D(2020, 11, 20), 2, 1000), (2, D(2020, 12, 20), 2, 1990),
        (3, D(2020, 10, 10), 1, 990), (3, D(2020, 11, 10), 3, 19900),
        (4, D(2020, 6, 1), 3, 19900),
    ]
    unpriced = S.payments(events.where("customer_id = 2"), plans.where("plan_id = 2")).collect()
    assert sorted((r.payment_date, r.plan_name, r.amount_cents) for r in unpriced)[1:] == [
        (D(2020, 11, 20), "pro monthly", None), (D(2020, 12, 20), "pro monthly", 1990),
    ]
