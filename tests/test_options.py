"""The keyword options that give the other reading of a business rule; defaults stay as tested
elsewhere."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.test_delivery import T0, _tables
from tillroll.plans import delivery as Dl
from tillroll.plans import ledger as B
from tillroll.plans import retail as R
from tillroll.plans import subscriptions as S
from tillroll.sources import SCHEMAS

D = dt.date


def test_largest_order_delivered_only(spark):
    t = _tables(
        spark,
        [(1, 5, 1, None, None, T0)] * 3 + [(2, 6, 1, None, None, T0)] * 2,
        runs=[(1, 1, "null", "null", "null", "Customer Cancellation", None),
              (2, 1, "2021-01-01 18:10:00", "10km", "20 mins", None, 4)],
    )
    assert [tuple(r) for r in Dl.largest_order(t.lines).collect()] == [(1, 3)]
    assert [tuple(r) for r in Dl.largest_order(t.lines, runs=t.runs).collect()] == [(2, 2)]


def test_weekly_signups_anchor(spark):
    couriers = spark.createDataFrame(
        [(1, D(2021, 1, 1)), (2, D(2021, 1, 7)), (3, D(2021, 1, 8)), (4, D(2021, 2, 3))], SCHEMAS["couriers"]
    )
    default = {r.week_number: r.runners_registered for r in Dl.weekly_signups(couriers).collect()}
    assert default == {1: 2, 2: 2}  # day-of-month weeks: 1 and 3 Feb fall in week 1, 7 and 8 in week 2
    anchored = {r.week_number: r.runners_registered for r in Dl.weekly_signups(couriers, anchor=D(2021, 1, 1)).collect()}
    assert anchored == {1: 2, 2: 1, 5: 1}


def test_distance_and_pay_per_order(spark):
    t = _tables(
        spark,
        [(1, 5, 1, None, None, T0)] * 3 + [(2, 5, 2, None, None, T0)],
        runs=[(1, 1, "2021-01-01 18:10:00", "10km", "20", None, None),
              (2, 1, "2021-01-01 18:10:00", "20 km", "20", None, None)],
    )
    (per_pizza,) = Dl.customer_distance(t).collect()
    (per_order,) = Dl.customer_distance(t, per_order=True).collect()
    assert per_pizza.avg_distance_travelled == 12.5  # (3 * 10 + 20) / 4
    assert per_order.avg_distance_travelled == 15.0  # (10 + 20) / 2
    (net,) = Dl.net_revenue(t).collect()
    (net_order,) = Dl.net_revenue(t, per_order=True).collect()
    # revenue 3 * 12 + 10 = 46; pay 0.30 per km per pizza = 9 + 6 = 15, per order = 3 + 6 = 9
    assert (net.restaurant_earnings, net_order.restaurant_earnings) == ("$ 31.00", "$ 37.00")
    (plain,) = Dl.net_revenue(t, formatted=False).collect()
    assert str(plain.restaurant_earnings) == "31.00"
    (revenue,) = Dl.revenue(t, formatted=False).collect()
    (extras,) = Dl.revenue_extras(t, formatted=False).collect()
    assert (revenue.total_earnings, extras.restaurant_earnings) == (46, 46)


def test_ingredient_marker(spark):
    t = _tables(spark, [(1, 9, 1, None, "1", T0)])
    (row,) = Dl.ingredient_list(t, marker="x").collect()
    assert row.full_ingredients_list == "Meatlovers: 2xBacon, BBQ Sauce, Beef, Cheese"


def _txns(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["account_txns"])


def test_ledger_by_year_keeps_years_apart(spark):
    txns = _txns(
        spark,
        [
            (1, 1, D(2020, 1, 5), "deposit", 10),
            (2, 1, D(2021, 1, 5), "deposit", 10),
            (3, 1, D(2021, 1, 6), "deposit", 10),
            (4, 1, D(2021, 1, 7), "purchase", 1),
        ],
    )
    merged = {(r.month_name, r.txn_type): r.num_of_txn for r in B.monthly_type_counts(txns).collect()}
    assert merged == {("January", "deposit"): 3, ("January", "purchase"): 1}
    split = {(r.year, r.txn_type): r.num_of_txn for r in B.monthly_type_counts(txns, by_year=True).collect()}
    assert split == {(2020, "deposit"): 1, (2021, "deposit"): 2, (2021, "purchase"): 1}
    active = {(r.year, r.month_name): r.customers_with_desired_txns for r in B.active_customers(txns, by_year=True).collect()}
    assert active == {(2021, "January"): 1}
    interest = {(r.year, r.month): r.monthly_data_allocation_including_interest for r in B.alloc_interest(txns, by_year=True).collect()}
    assert set(interest) == {(2020, 1), (2021, 1)}
    merged_rt = [(r.month_num, r.real_time_balance) for r in B.alloc_realtime(txns).collect()]
    assert merged_rt == [(1, 29)]
    split_rt = sorted((r.year, r.month_num, r.real_time_balance) for r in B.alloc_realtime(txns, by_year=True).collect())
    assert split_rt == [(2020, 1, 10), (2021, 1, 29)]


def test_month_end_balance_fill_gaps(spark):
    txns = _txns(
        spark,
        [(1, 1, D(2020, 1, 5), "deposit", 10), (2, 1, D(2020, 4, 2), "purchase", 3), (3, 2, D(2020, 2, 1), "deposit", 7)],
    )
    plain = sorted((r.customer_id, r.end_of_month, r.balance) for r in B.month_end_balance(txns).collect())
    assert plain == [(1, D(2020, 1, 31), 10), (1, D(2020, 4, 30), 7), (2, D(2020, 2, 29), 7)]
    filled = sorted((r.customer_id, r.end_of_month, r.balance) for r in B.month_end_balance(txns, fill_gaps=True).collect())
    assert filled == [
        (1, D(2020, 1, 31), 10),
        (1, D(2020, 2, 29), 10),
        (1, D(2020, 3, 31), 10),
        (1, D(2020, 4, 30), 7),
        (2, D(2020, 2, 29), 7),
    ]
    until = sorted(
        (r.customer_id, r.end_of_month, r.balance)
        for r in B.month_end_balance(txns, fill_gaps=True, until=D(2020, 3, 15)).collect()
        if r.customer_id == 2
    )
    assert until == [(2, D(2020, 2, 29), 7), (2, D(2020, 3, 31), 7)]


def test_monthly_trials_by_year(spark):
    events = spark.createDataFrame(
        [(1, 0, D(2020, 3, 1)), (2, 0, D(2021, 3, 9)), (3, 1, D(2021, 3, 9))], SCHEMAS["plan_events"]
    )
    assert [tuple(r) for r in S.monthly_trials(events).collect()] == [(3, "March", 2)]
    got = sorted(tuple(r) for r in S.monthly_trials(events, by_year=True).collect())
    assert got == [(2020, 3, "March", 1), (2021, 3, "March", 1)]


def _raw(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["weekly_sales_raw"])


def test_retail_week_segment_and_exact_options(spark):
    raw = _raw(
        spark,
        [
            ("15/6/20", "ASIA", "Retail", "null", "New", 3, 10),
            ("1/1/20", "ASIA", "Retail", "C1", "New", 3, 11),
            ("6/1/20", "EUROPE", "Online", "", "New", 1, 1),
        ],
    )
    iso = {r.week_date: r.week_number for r in R.typed_sales(raw).collect()}
    ordinal = {r.week_date: r.week_number for r in R.typed_sales(raw, week="ordinal").collect()}
    assert iso == {D(2020, 6, 15): 25, D(2020, 1, 1): 1, D(2020, 1, 6): 2}
    assert ordinal == {D(2020, 6, 15): 24, D(2020, 1, 1): 1, D(2020, 1, 6): 1}
    kept = sorted("<null>" if r.segment is None else r.segment for r in R.typed_sales(raw).collect())
    cleaned = sorted(
        "<null>" if r.segment is None else r.segment for r in R.typed_sales(raw, clean_segment=True).collect()
    )
    assert kept == ["", "C1", "null"]
    assert cleaned == ["<null>", "<null>", "C1"]
    with pytest.raises(ValueError):
        R.typed_sales(raw, week="monthly")
    sales = R.clean_sales(raw)
    truncated = {r.platform: r.avg_transaction_size for r in R.transaction_size(sales).collect()}
    exact = {r.platform: r.avg_transaction_size for r in R.transaction_size(sales, exact=True).collect()}
    assert truncated == {"Retail": 3, "Online": 1}
    assert exact == {"Retail": 3.5, "Online": 1.0}


def test_retail_by_year(spark):
    raw = _raw(
        spark,
        [
            ("6/4/20", "ASIA", "Retail", "C1", "New", 1, 30),
            ("6/4/20", "ASIA", "Online", "C1", "New", 1, 10),
            ("8/4/19", "ASIA", "Online", "C1", "New", 1, 10),
        ],
    )
    sales = R.clean_sales(raw)
    merged = {(r.month_name, r.platform): r.percentage_of_sales for r in R.platform_share(sales).collect()}
    assert merged == {("April", "Retail"): 60.0, ("April", "Online"): 40.0}
    split = {
        (r.calendar_year, r.platform): r.percentage_of_sales for r in R.platform_share(sales, by_year=True).collect()
    }
    assert split == {(2020, "Retail"): 75.0, (2020, "Online"): 25.0, (2019, "Online"): 100.0}
    regions = sorted(tuple(r) for r in R.region_month_sales(sales, by_year=True).collect())
    assert regions == [("ASIA", 2019, 4, 10), ("ASIA", 2020, 4, 40)]
