"""Delivery jobs against their DuckDB statements, plus hand-built edge cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException

from tests.conftest import assert_same_rows, data_dir, duck
from tillroll.plans import delivery as D
from tillroll.sources import SCHEMAS

ORACLES = [
    (D.clean_lines_job, D.CLEAN_LINES_SQL),
    (D.clean_runs_job, D.CLEAN_RUNS_SQL),
    (D.scan, D.SCAN_SQL),
    (D.item_count_job, D.ITEM_COUNT_SQL),
    (D.order_count_job, D.ORDER_COUNT_SQL),
    (D.orders_by_runner_job, D.ORDERS_BY_RUNNER_SQL),
    (D.items_by_type_job, D.ITEMS_BY_TYPE_SQL),
    (D.customer_mix_job, D.CUSTOMER_MIX_SQL),
    (D.largest_order_job, D.LARGEST_ORDER_SQL),
    (D.change_split_job, D.CHANGE_SPLIT_SQL),
    (D.both_changes_job, D.BOTH_CHANGES_SQL),
    (D.hourly_volume_job, D.HOURLY_VOLUME_SQL),
    (D.weekday_volume_job, D.WEEKDAY_VOLUME_SQL),
    (D.weekly_signups_job, D.WEEKLY_SIGNUPS_SQL),
    (D.pickup_wait_job, D.PICKUP_WAIT_SQL),
    (D.prep_by_size_job, D.PREP_BY_SIZE_SQL),
    (D.customer_distance_job, D.CUSTOMER_DISTANCE_SQL),
    (D.time_range_job, D.TIME_RANGE_SQL),
    (D.runner_speed_job, D.RUNNER_SPEED_SQL),
    (D.success_rate_job, D.SUCCESS_RATE_SQL),
    (D.recipe_items_job, D.RECIPE_ITEMS_SQL),
    (D.top_extra_job, D.TOP_EXTRA_SQL),
    (D.top_exclusion_job, D.TOP_EXCLUSION_SQL),
    (D.parse_choices_job, D.PARSE_CHOICES_SQL),
    (D.item_label_job, D.ITEM_LABEL_SQL),
    (D.ingredient_list_job, D.INGREDIENT_LIST_SQL),
    (D.ingredient_usage_job, D.INGREDIENT_USAGE_SQL),
    (D.revenue_job, D.REVENUE_SQL),
    (D.revenue_extras_job, D.REVENUE_EXTRAS_SQL),
    (D.revenue_premium_job, D.REVENUE_PREMIUM_SQL),
    (D.net_revenue_job, D.NET_REVENUE_SQL),
    (D.ratings_table_job, D.RATINGS_TABLE_SQL),
    (D.order_summary_job, D.ORDER_SUMMARY_SQL),
    (D.runner_report_job, D.RUNNER_REPORT_SQL),
    (D.weekly_signups_by_date_job, D.WEEKLY_SIGNUPS_BY_DATE_SQL),
    (D.courier_pay_job, D.COURIER_PAY_SQL),
    (D.order_audit_job, D.ORDER_AUDIT_SQL),
]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_matches_duckdb(spark, table_set, job, sql):
    path = data_dir(table_set)
    assert_same_rows(job(spark, path), duck(path), sql)


RECIPES = [(1, "Meatlovers", "1, 2, 3, 4"), (2, "Vegetarian", "4,6, 7 ")]
TOPPINGS = [(1, "Bacon"), (2, "BBQ Sauce"), (3, "Beef"), (4, "Cheese"), (6, "Mushrooms"), (7, "olives")]
T0 = dt.datetime(2021, 1, 1, 18, 0, 0)


def _tables(spark, lines, runs=(), couriers=()):
    return D.DeliveryTables(
        lines=spark.createDataFrame(list(lines), SCHEMAS["pizza_order_lines"]),
        runs=spark.createDataFrame(list(runs), SCHEMAS["courier_runs"]),
        couriers=spark.createDataFrame(list(couriers), SCHEMAS["couriers"]),
        recipes=spark.createDataFrame(RECIPES, SCHEMAS["pizza_recipes"]),
        toppings=spark.createDataFrame(TOPPINGS, SCHEMAS["pizza_toppings"]),
    )


def test_ingredient_list_counts_and_order(spark):
    t = _tables(
        spark,
        [
            (1, 9, 1, "3, 3, 99", " 1 ,1", T0),  # exclude Beef twice, unknown 99; Bacon twice extra
            (2, 9, 2, None, "bacon, 7", T0),  # a word token is ignored
            (3, 9, 5, None, None, T0),  # no recipe: no row
        ],
    )
    got = sorted(tuple(r) for r in D.ingredient_list(t).collect())
    assert got == [
        (1, "Meatlovers: 3*Bacon, BBQ Sauce, Cheese"),
        (2, "Vegetarian: Cheese, Mushrooms, 2*olives"),
    ]


def test_item_label_keeps_list_order_and_repeats(spark):
    t = _tables(spark, [(1, 9, 1, "4", "6, 1, 6", T0), (2, 9, 2, "null", " ", T0)])
    got = sorted(tuple(r) for r in D.item_label(t).collect())
    assert got == [
        (1, "Meat Lovers - Exclude Cheese - Extra Mushrooms, Bacon, Mushrooms"),
        (2, "Vegetarian"),
    ]


def test_clean_runs_reads_units_and_markers(spark):
    t = _tables(
        spark,
        [],
        [
            (1, 5, " 2020-01-01 18:20:00 ", "12.3 KM", "120 minutes", " null ", 4),
            (2, 5, "NULL", "null", "", "Customer Cancellation", None),
            (3, 5, "yesterday", "far", "25mins", "", 9),
        ],
    )
    rows = {r.order_id: r for r in D.clean_runs(t.runs).collect()}
    assert rows[1].distance_km == 12.3 and rows[1].duration_min == 120
    assert rows[1].pickup_time == dt.datetime(2020, 1, 1, 18, 20) and rows[1].cancellation is None
    assert rows[2].pickup_time is None and rows[2].distance_km is None
    assert rows[3].duration_min == 25 and rows[3].distance_km is None
    flags = {r.order_id: r.unreadable for r in D.typed_runs(t.runs).collect()}
    assert flags[3] == "pickup_time,distance" and flags[1] is None and flags[2] is None


def test_wait_truncates_toward_zero_and_allows_clock_errors(spark):
    t = _tables(
        spark,
        [(1, 9, 1, None, None, dt.datetime(2020, 1, 1, 10, 0, 50)),
         (2, 9, 1, None, None, dt.datetime(2020, 1, 1, 10, 0, 50))],
        [
            (1, 5, "2020-01-01 11:10:10", "5km", "10", None, None),  # 69 min 20 s -> 69
            (2, 5, "2020-01-01 09:59:40", "5km", "10", None, None),  # -70 s -> -1
        ],
    )
    (row,) = D.pickup_wait(t).collect()
    assert row.avg_pickup_time == (69 - 1) // 2


def test_net_revenue_is_exact(spark):
    t = _tables(
        spark,
        [(1, 9, 1, None, None, T0), (1, 9, 1, None, None, T0), (2, 9, 2, None, None, T0)],
        [(1, 5, None, "10.05km", "10", None, None), (2, 5, None, "0.1", "3", None, None)],
    )
    (row,) = D.net_revenue(t).collect()
    # 2 x (12 - 3.015) + (10 - 0.03) = 27.94
    assert row.restaurant_earnings == "$ 27.94"


def test_ids_are_kept_up_to_the_largest_and_larger_numbers_need_review(spark):
    t = _tables(spark, [(1, 9, 1, "2147483647, 1234567890", "007", T0), (2, 9, 1, "2147483648, 5", None, T0)])
    found = {r.order_id: (r.exclusion_ids, r.extra_ids, r.bad_tokens) for r in D.parse_choices(t.lines).collect()}
    assert found == {1: ([2147483647, 1234567890], [7], 0), 2: ([5], [], 1)}


def test_time_range_uses_the_time_of_each_line(spark):
    # Made-up order whose lines were keyed in at two times: waits of 60 and 10 minutes, ride of 5.
    later = T0 + dt.timedelta(minutes=50)
    pickup = (T0 + dt.timedelta(minutes=60)).strftime("%Y-%m-%d %H:%M:%S")
    t = _tables(spark, [(1, 9, 1, None, None, T0), (1, 8, 1, None, None, later)], [(1, 5, pickup, "1km", "5", None, None)])
    assert D.time_range(t).first()[0] == 50


def test_revenue_is_zero_when_nothing_was_delivered(spark):
    t = _tables(spark, [(1, 9, 1, None, "1", T0)], [(1, 5, None, None, None, "Customer Cancellation", None)])
    assert [f(t).first()[0] for f in (D.revenue, D.revenue_extras, D.revenue_premium)] == ["$ 0"] * 3


def test_scan_checks_and_names_all_inputs(spark, tmp_root):
    folder = os.path.join(tmp_root, "delivery_scan")
    for name in D.DeliveryTables.TABLES.values():
        with pytest.raises(AnalysisException):
            D.scan(spark, folder)
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    assert D.scan(spark, folder).columns == ["runner_id", "registration_date"]
    assert all(spark.table(name).count() == 0 for name in D.DeliveryTables.TABLES.values())


def test_runner_report_edges(spark):
    # Made-up runs: a cancelled run, a rated run whose order has no lines, an unregistered
    # courier with an out-of-range rating, and a registered courier without runs.
    t = _tables(
        spark,
        [(1, 5, 1, None, None, T0), (2, 5, 2, None, None, T0), (4, 6, 1, None, None, T0)],
        runs=[
            (1, 1, "2021-01-01 18:10:00", "10km", "20 mins", None, 4),
            (2, 1, "null", "null", "null", "Restaurant Cancellation", None),
            (3, 2, "2021-01-01 18:05:00", "5 km", "10", None, 5),
            (4, 9, "2021-01-01 18:30:00", "12", "30", None, 7),
        ],
        couriers=[(1, dt.date(2021, 1, 1)), (2, dt.date(2021, 1, 2)), (3, dt.date(2021, 1, 3))],
    )
    rows = {r.runner_id: r for r in D.runner_report(t).collect()}
    assert sorted(rows) == [1, 2, 3, 9]
    one, two, three, nine = rows[1], rows[2], rows[3], rows[9]
    assert (one.orders_delivered, one.success_pct, one.avg_pickup_min, one.speed_km_h, one.avg_rating) == (
        1, 50.0, 10, 30.0, 4.0
    )
    assert (two.orders_delivered, two.avg_pickup_min, two.avg_rating) == (1, None, 5.0)
    assert (three.orders_delivered, three.success_pct, three.avg_pickup_min, three.avg_rating) == (0, None, None, None)
    assert (nine.registration_date, nine.avg_pickup_min, nine.speed_km_h, nine.avg_rating) == (None, 30, 24.0, None)
