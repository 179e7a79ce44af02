"""Loyalty jobs against their DuckDB statements, plus hand-built edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir, duck
from tillroll.operators import expand_counts
from tillroll.plans import loyalty as L
from tillroll.sources import SCHEMAS

ORACLES = [
    (L.scan, L.SCAN_SQL),
    (L.total_spend_job, L.TOTAL_SPEND_SQL),
    (L.visit_days_job, L.VISIT_DAYS_SQL),
    (L.first_items_job, L.FIRST_ITEMS_SQL),
    (L.top_item_job, L.TOP_ITEM_SQL),
    (L.top_item_by_customer_job, L.TOP_ITEM_BY_CUSTOMER_SQL),
    (L.favourite_items_job, L.FAVOURITE_ITEMS_SQL),
    (L.first_after_join_job, L.FIRST_AFTER_JOIN_SQL),
    (L.last_before_join_job, L.LAST_BEFORE_JOIN_SQL),
    (L.pre_join_spend_job, L.PRE_JOIN_SPEND_SQL),
    (L.points_job, L.POINTS_SQL),
    (L.promo_points_job, L.PROMO_POINTS_SQL),
    (L.member_flag_job, L.MEMBER_FLAG_SQL),
    (L.member_rank_job, L.MEMBER_RANK_SQL),
    (L.customer_report_job, L.CUSTOMER_REPORT_SQL),
    (L.monthly_points_job, L.MONTHLY_POINTS_SQL),
    (L.product_pairs_job, L.PRODUCT_PAIRS_SQL),
    (L.join_effect_job, L.JOIN_EFFECT_SQL),
]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_matches_duckdb(spark, table_set, job, sql):
    path = data_dir(table_set)
    assert_same_rows(job(spark, path), duck(path), sql)


def _tables(spark, purchases, members, menu=None):
    menu = menu or [(1, "sushi", 10), (2, "curry", 15), (3, "ramen", 12)]
    return L.LoyaltyTables(
        purchases=spark.createDataFrame(purchases, SCHEMAS["diner_purchases"]),
        menu=spark.createDataFrame(menu, SCHEMAS["diner_menu"]),
        members=spark.createDataFrame(members, SCHEMAS["diner_members"]),
    )


D = dt.date


def test_member_rank_gaps_and_repeats(spark):
    t = _tables(
        spark,
        [
            (1, D(2021, 1, 1), 1),
            (1, D(2021, 1, 7), 2),
            (1, D(2021, 1, 7), 2),  # a repeat is a second purchase
            (1, D(2021, 1, 9), 3),
            (1, D(2021, 1, 9), 99),  # off the menu: dropped
            (2, D(2021, 1, 3), 1),  # not a member
        ],
        [(1, D(2021, 1, 7))],
    )
    got = sorted(
        (r.customer_id, r.order_date, r.member, r.ranking) for r in L.member_rank(t).collect()
    )
    assert got == [
        (1, D(2021, 1, 1), "N", None),
        (1, D(2021, 1, 7), "Y", 1),
        (1, D(2021, 1, 7), "Y", 1),
        (1, D(2021, 1, 9), "Y", 3),
        (2, D(2021, 1, 3), "N", None),
    ]


def test_as_of_days_keep_repeats_and_use_unknown_products_for_the_day(spark):
    t = _tables(
        spark,
        [
            (1, D(2021, 1, 5), 99),  # unknown product still fixes the day before joining
            (1, D(2021, 1, 4), 1),
            (1, D(2021, 1, 10), 2),
            (1, D(2021, 1, 10), 2),
            (2, D(2021, 1, 1), 3),  # member who never bought after joining
        ],
        [(1, D(2021, 1, 6)), (2, D(2021, 1, 2)), (3, D(2021, 1, 1))],
    )
    after = sorted(tuple(r) for r in L.first_after_join(t).collect())
    before = sorted(tuple(r) for r in L.last_before_join(t).collect())
    assert after == [(1, 2, "curry"), (1, 2, "curry")]
    # The last day before joining held only an unknown product, so nothing is reported for 1.
    assert before == [(2, 3, "ramen")]


def test_promo_points_do_not_stack(spark):
    t = _tables(
        spark,
        [
            (1, D(2021, 1, 7), 1),  # sushi in promo week: 20 per dollar, not 40
            (1, D(2021, 1, 8), 2),  # join day + 1: 20
            (1, D(2021, 1, 14), 2),  # join day + 7: 10
            (1, D(2021, 2, 1), 2),  # at the cutoff: excluded
        ],
        [(1, D(2021, 1, 7))],
    )
    (row,) = L.promo_points(t).collect()
    assert row.total_january_points == 10 * 20 + 15 * 20 + 15 * 10


def test_customer_report_zero_and_null_rules(spark):
    t = _tables(
        spark,
        [(1, D(2021, 1, 1), 99), (2, D(2021, 1, 1), 1), (2, D(2021, 3, 1), 1)],
        [(2, D(2021, 1, 1))],
    )
    rows = {r.customer_id: r for r in L.customer_report(t).collect()}
    assert rows[1].total_amount_spent == 0 and rows[1].points == 0
    assert rows[1].total_january_points is None and rows[1].join_date is None
    assert rows[2].total_january_points == 200 and rows[2].number_days_visited == 2


def test_top_item_tie_goes_to_smallest_id(spark):
    t = _tables(spark, [(1, D(2021, 1, 1), 3), (2, D(2021, 1, 1), 2)], [])
    assert [tuple(r) for r in L.top_item(t.purchases).collect()] == [(2, 1)]


def test_hot_customer_plans_have_no_row_level_window(spark):
    t = _tables(spark, [(1, D(2021, 1, 1), 1)], [(1, D(2021, 1, 1))])
    plan = L.member_rank(t)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert F is not None


def test_member_rank_spreads_a_hot_buyer_before_ranking(spark):
    # Made-up purchases: customer 1 buys every day, several times a day, and joins mid-way.
    rows = [(1, D(2021, 1, 1) + dt.timedelta(days=i), 1 + i % 3) for i in range(60)] * 4
    t = _tables(spark, rows + [(2, D(2021, 1, 5), 2)], [(1, D(2021, 1, 31))])
    compact = L._flagged_compact(t)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    # Adaptive execution would merge these tiny partitions into one; the partitioning itself is
    # what is checked here.
    spark.conf.set(key, "false")
    try:
        spread = compact.where(F.col("customer_id") == 1).select(F.spark_partition_id()).distinct().count()
        ranked = L.member_rank(t).where(F.col("customer_id") == 1).collect()
    finally:
        spark.conf.set(key, before)
    assert spread > 1
    ranks = sorted((r.order_date, r.ranking) for r in ranked if r.member == "Y")
    # 30 member days (31 Jan to 1 Mar), 4 rows each: day k's rows rank 4 * k + 1.
    assert [r for _, r in ranks] == [4 * (i // 4) + 1 for i in range(120)]
    assert all(r.ranking is None for r in ranked if r.member == "N")


def test_repeats_are_written_in_blocks_spread_over_tasks(spark):
    counted = spark.createDataFrame([("hot", 2345), ("one", 1), ("two", 2)], "item string, n long")
    rows = expand_counts(counted, block=10)
    assert rows.columns == ["item"]
    assert dict(rows.groupBy("item").count().collect()) == {"hot": 2345, "one": 1, "two": 2}
    sizes = rows.where("item = 'hot'").groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) > 4 and max(r["count"] for r in sizes) < 1200
