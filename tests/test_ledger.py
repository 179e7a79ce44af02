"""Ledger jobs against their DuckDB statements, plus hand-built edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir, duck
from tillroll.plans import ledger as B
from tillroll.sources import SCHEMAS, read_stored

ORACLES = [
    (B.scan, B.SCAN_SQL),
    (B.clean_txns_job, B.CLEAN_TXNS_SQL),
    (B.unique_nodes_job, B.UNIQUE_NODES_SQL),
    (B.nodes_by_region_job, B.NODES_BY_REGION_SQL),
    (B.customers_by_region_job, B.CUSTOMERS_BY_REGION_SQL),
    (B.raw_tenure_job, B.RAW_TENURE_SQL),
    (B.tenure_outliers_job, B.TENURE_OUTLIERS_SQL),
    (B.avg_tenure_job, B.AVG_TENURE_SQL),
    (B.tenure_percentiles_job, B.TENURE_PERCENTILES_SQL),
    (B.type_totals_job, B.TYPE_TOTALS_SQL),
    (B.deposit_profile_job, B.DEPOSIT_PROFILE_SQL),
    (B.monthly_type_counts_job, B.MONTHLY_TYPE_COUNTS_SQL),
    (B.active_customers_job, B.ACTIVE_CUSTOMERS_SQL),
    (B.month_end_balance_job, B.MONTH_END_BALANCE_SQL),
    (B.month_end_balance_filled_job, B.MONTH_END_BALANCE_FILLED_SQL),
    (B.closing_balance_job, B.CLOSING_BALANCE_SQL),
    (B.opening_balance_job, B.OPENING_BALANCE_SQL),
    (B.growth_share_job, B.GROWTH_SHARE_SQL),
    (B.running_balance_job, B.RUNNING_BALANCE_SQL),
    (B.monthly_net_flow_job, B.MONTHLY_NET_FLOW_SQL),
    (B.balance_stats_job, B.BALANCE_STATS_SQL),
    (B.alloc_prior_month_job, B.ALLOC_PRIOR_MONTH_SQL),
    (B.alloc_trailing_job, B.ALLOC_TRAILING_SQL),
    (B.alloc_prior_balance_job, B.ALLOC_PRIOR_BALANCE_SQL),
    (B.alloc_trailing_balance_job, B.ALLOC_TRAILING_BALANCE_SQL),
    (B.alloc_realtime_balance_job, B.ALLOC_REALTIME_BALANCE_SQL),
    (B.alloc_realtime_job, B.ALLOC_REALTIME_SQL),
    (B.alloc_interest_job, B.ALLOC_INTEREST_SQL),
    (B.node_storage_job, B.NODE_STORAGE_SQL),
]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_matches_duckdb(spark, table_set, job, sql):
    path = data_dir(table_set)
    assert_same_rows(job(spark, path), duck(path), sql)


D = dt.date


def _txns(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["account_txns"])


def _nodes(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["node_allocations"])


def test_running_balance_chunks_match_a_plain_window(spark):
    # Made-up postings: one busy customer over two days, back-dated ids and NULL amounts.
    rows = []
    for i in range(1, 60):
        kind = ["deposit", "purchase", "withdrawal", "refund"][i % 4]
        amount = None if i % 11 == 0 else i * 3
        day = D(2020, 1, 2) if i % 7 == 0 else D(2020, 1, 1 + (i % 3))
        rows.append((i, 1 + (i % 2), day, kind, amount))
    txns = _txns(spark, rows)
    flows = txns.select("txn_id", "customer_id", "txn_date", B.flow().alias("flow"))
    small = B.running_sum(flows, "customer_id", "txn_date", "txn_id", "flow", out="cum", chunk_size=4)
    from pyspark.sql import Window

    w = Window.partitionBy("customer_id").orderBy("txn_date", "txn_id").rowsBetween(Window.unboundedPreceding, 0)
    plain = flows.withColumn("cum", F.sum(F.coalesce("flow", F.lit(0))).over(w))
    got = {r.txn_id: r.cum for r in small.collect()}
    want = {r.txn_id: r.cum for r in plain.collect()}
    assert got == want
    assert len(got) == 59


def test_clean_txns_quarantines_by_reason(spark):
    txns = _txns(
        spark,
        [
            (1, 1, D(2020, 1, 1), "deposit", 10),
            (2, 1, D(2020, 1, 1), "Deposit", 10),
            (3, 1, D(2020, 1, 2), "refund", 5),
            (4, 1, D(2020, 1, 2), "purchase", None),
            (5, 1, D(2020, 1, 3), "purchase", 4),
            (6, 1, D(2020, 1, 3), "purchase", 4),  # a repeat under a new id stays
        ],
    )
    valid, rejected = B.replace_with_quarantine(B.with_clean_flow(txns), "test_ledger_clean", B.rejection_reason())
    assert sorted((r.txn_id, r.flow) for r in valid.collect()) == [(1, 10), (5, -4), (6, -4)]
    assert sorted((r.txn_id, r.reason) for r in rejected.collect()) == [
        (2, "unknown_type"),
        (3, "unknown_type"),
        (4, "missing_amount"),
    ]
    stored = read_stored(spark, "test_ledger_clean")
    assert stored.count() == 6


def test_growth_share_boundary_and_zero_opening(spark):
    txns = _txns(
        spark,
        [
            # closing 5.005% of opening rounds to 5.01: qualifies
            (1, 1, D(2020, 1, 1), "deposit", 20000),
            (2, 1, D(2020, 1, 2), "purchase", 18999),
            # closing 5.004% of opening rounds to 5.00: does not
            (3, 2, D(2020, 1, 1), "deposit", 25000),
            (4, 2, D(2020, 1, 2), "withdrawal", 23749),
            # NULL opening never qualifies
            (5, 3, D(2020, 1, 1), "deposit", None),
            (6, 3, D(2020, 1, 2), "deposit", 500),
            # zero opening never qualifies
            (7, 4, D(2020, 1, 1), "deposit", 0),
            (8, 4, D(2020, 1, 3), "deposit", 90),
            # no deposit: not a depositor at all
            (9, 5, D(2020, 1, 1), "purchase", 3),
        ],
    )
    (row,) = B.growth_share(txns).collect()
    assert row.percent_of_customers == pytest.approx(25.0)


def test_opening_balance_ties_to_smaller_id(spark):
    txns = _txns(
        spark,
        [
            (9, 1, D(2020, 1, 5), "deposit", 50),
            (7, 1, D(2020, 1, 5), "deposit", 70),
            (3, 1, D(2020, 1, 9), "deposit", 30),  # back-dated id, later day
        ],
    )
    (row,) = B.opening_balance(txns).collect()
    assert (row.opening_date, row.opening_balance) == (D(2020, 1, 5), 70)


def test_alloc_interest_rounds_exactly(spark):
    # 9125 * 6 / 36500 is exactly 1.5, which rounds up to 2.
    txns = _txns(spark, [(1, 1, D(2020, 1, 1), "deposit", 9125), (2, 2, D(2020, 1, 2), "withdrawal", 10000)])
    rows = {r.month: r.monthly_data_allocation_including_interest for r in B.alloc_interest(txns).collect()}
    assert rows == {1: 9125 - 10000 + 2 + 0}


def test_alloc_trailing_empty_span_is_null(spark):
    txns = _txns(spark, [(1, 1, D(2020, 2, 20), "deposit", 40)])
    rows = {r.month_num: r.data_allocation for r in B.alloc_trailing(txns).collect()}
    assert rows == {2: None, 3: 40, 4: None, 5: None}


def test_percentiles_interpolate_and_approx_ranks(spark):
    rows = []
    for i, days in enumerate([1, 2, 3, 4, 10, 10, 20, 40, 80, 100]):
        start = D(2020, 1, 1) + dt.timedelta(days=i)
        rows.append((i, 1, "A", 1, start, start + dt.timedelta(days=days)))
    rows.append((99, 1, "A", 1, D(2020, 1, 1), D(9999, 12, 31)))
    rows.append((98, 1, "A", 1, D(2020, 1, 1), None))
    nodes = _nodes(spark, rows)
    (exact,) = B.tenure_percentiles(nodes).collect()
    values = sorted([1, 2, 3, 4, 10, 10, 20, 40, 80, 100])

    def interp(q):
        pos = q * (len(values) - 1)
        lo = int(pos)
        hi = min(lo + 1, len(values) - 1)
        return values[lo] + (values[hi] - values[lo]) * (pos - lo)

    assert (exact.median, exact.p80, exact.p95) == pytest.approx((interp(0.5), interp(0.8), interp(0.95)))
    (approx,) = B.tenure_percentiles_approx(nodes).collect()
    n = len(values)
    for q, got in zip((0.5, 0.8, 0.95), (approx.median, approx.p80, approx.p95)):
        assert got in values
        ranks = [i + 1 for i, v in enumerate(values) if v == got]
        assert min(abs(r - q * n) for r in ranks) <= max(1, 0.01 * n)


def test_approx_percentiles_on_tables(spark):
    path = data_dir("sf0.01")
    got = {r.region_id: r for r in B.tenure_percentiles_approx_job(spark, path).collect()}
    days = (
        B.closed_allocations(B.load(spark, path).nodes)
        .select("region_id", F.datediff("end_date", "start_date").alias("d"))
        .collect()
    )
    by_region: dict[int, list[int]] = {}
    for r in days:
        by_region.setdefault(r.region_id, []).append(r.d)
    assert set(got) == set(by_region)
    for region, values in by_region.items():
        values.sort()
        n = len(values)
        for q, v in zip((0.5, 0.8, 0.95), (got[region].median, got[region].p80, got[region].p95)):
            assert v in values
            first = values.index(v) + 1
            last = n - values[::-1].index(v)
            target = q * n
            assert first - 0.01 * n - 1 <= target <= last + 0.01 * n + 1


def test_scan_fails_on_wrong_type(spark, tmp_root):
    import os

    from tillroll.sources import SchemaMismatch

    folder = os.path.join(tmp_root, "bad_ledger")
    spark.createDataFrame([(1, 1, "2020-01-01", "deposit", 5)], "txn_id long, customer_id long, txn_date string, "
                          "txn_type string, txn_amount long").write.mode("overwrite").parquet(
        os.path.join(folder, "account_txns.parquet"))
    _nodes(spark, [(1, 1, "A", 1, D(2020, 1, 1), D(2020, 1, 5))]).write.mode("overwrite").parquet(
        os.path.join(folder, "node_allocations.parquet"))
    with pytest.raises(SchemaMismatch):
        B.scan(spark, folder)


def test_trailing_balance_matches_day_by_day_means(spark):
    # Made-up postings: one account going negative, one posting on the anchor day (not counted),
    # one exactly at the window's first day and one long before it.
    rows = [
        (1, 1, D(2019, 12, 1), "deposit", 300),
        (2, 1, D(2020, 1, 2), "deposit", 60),
        (3, 1, D(2020, 1, 31), "purchase", 90),
        (4, 1, D(2020, 2, 1), "deposit", 1000),
        (5, 2, D(2020, 1, 10), "withdrawal", 500),
        (6, 2, D(2020, 1, 20), "deposit", 200),
        (7, 3, D(2020, 1, 15), "deposit", None),
    ]
    anchor = D(2020, 2, 1)
    got = B.alloc_trailing_balance(_txns(spark, rows), anchors=(anchor,), days=30).collect()
    held = 0
    for cust in (1, 2, 3):
        mine = [r for r in rows if r[1] == cust]
        total = 0
        for k in range(1, 31):
            day = anchor - dt.timedelta(days=k)
            sign = {"purchase": -1, "withdrawal": -1}
            total += sum(sign.get(r[3], 1) * (r[4] or 0) for r in mine if r[2] <= day)
        held += max(total, 0)
    assert [(r.month_num, r.data_allocation) for r in got] == [(2, round(held / 30, 2))]


def test_prior_balance_carries_quiet_months(spark):
    # Made-up postings: customer 1 is quiet in February, customer 2 goes negative in March.
    rows = [
        (1, 1, D(2020, 1, 5), "deposit", 100),
        (2, 1, D(2020, 3, 5), "purchase", 30),
        (3, 2, D(2020, 2, 5), "deposit", 50),
        (4, 2, D(2020, 3, 9), "withdrawal", 80),
        (5, 2, D(2020, 4, 1), "deposit", 10),
    ]
    got = B.alloc_prior_balance(_txns(spark, rows)).orderBy("month_start").collect()
    assert [(r.month, r.data_allocated) for r in got] == [
        ("January", None),
        ("February", 100),
        ("March", 150),
        ("April", 70),
    ]
    held = B.alloc_realtime_balance(_txns(spark, rows)).orderBy("month_start").collect()
    assert [r.data_allocated for r in held] == [100, 150, 70, 70]


def test_running_sum_spreads_a_hot_customer_over_tasks(spark):
    # Made-up postings: customer 1 holds most rows, all on one day; chunks of 16 rows must land
    # in several partitions, and the sums must still follow the posting order.
    rows = [(i, 1 if i % 10 else 2, D(2020, 1, 1), "deposit", 1) for i in range(1, 401)]
    flows = _txns(spark, rows).select("txn_id", "customer_id", "txn_date", B.flow().alias("flow"))
    out = B.running_sum(flows, "customer_id", "txn_date", "txn_id", "flow", out="cum", chunk_size=16)
    hot = out.where(F.col("customer_id") == 1)
    # Adaptive execution would merge these tiny partitions into one; the partitioning itself is
    # what is checked here.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        spread = hot.select(F.spark_partition_id().alias("p")).distinct().count()
        got = sorted((r.txn_id, r.cum) for r in hot.collect())
    finally:
        spark.conf.set(key, before)
    assert spread > 1
    assert [c for _, c in got] == list(range(1, len(got) + 1))


def test_balances_of_large_accounts_and_missing_depositors(spark):
    large = 4 * 10**18
    txns = _txns(spark, [(i, 1, D(2020, 1, i), "deposit" if i == 1 else "purchase", large if i == 1 else 1) for i in range(1, 5)])
    (row,) = B.balance_stats(txns).collect()
    assert (row.minimum, row.maximum) == (large - 3, large)
    assert B.growth_share(txns.where("txn_type = 'purchase'")).first()[0] is None
