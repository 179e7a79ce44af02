"""Streaming jobs: whole-stream results, resumption without double counting, idempotent upserts."""

from __future__ import annotations

import datetime as dt
import importlib
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir, duck
from tillroll.sources import SCHEMAS, checkpoint_root
from tillroll.streaming import live
from tillroll.streaming.upsert import read_current, upsert

UPSERT_MODULE = importlib.import_module("tillroll.streaming.upsert")


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (live.hourly_volume_stream_job, live.HOURLY_VOLUME_STREAM_SQL),
        (live.balance_stream_job, live.BALANCE_STREAM_SQL),
    ],
    ids=["hourly_volume_stream", "balance_stream"],
)
def test_stream_matches_duckdb(spark, table_set, job, sql):
    path = data_dir(table_set)
    assert_same_rows(job(spark, path), duck(path), sql)
    # A second run resumes from the checkpoint: nothing is counted twice.
    assert_same_rows(job(spark, path), duck(path), sql)


T = dt.datetime


def _lines(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["pizza_order_lines"])


def test_late_lines_update_their_hour_after_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-lines-")
    table = os.path.join(root, "pizza_order_lines.parquet")
    # Made-up order lines arriving in three files, then a fourth file after a restart.
    files = [
        [(1, 1, 1, None, None, T(2020, 1, 1, 18, 5)), (1, 1, 1, None, None, T(2020, 1, 1, 18, 5))],
        [(2, 2, 2, "4", None, T(2020, 1, 1, 19, 59)), (3, 3, 1, None, "1", T(2020, 1, 2, 0, 0))],
        [(4, 4, 1, None, None, T(2020, 1, 5, 12, 30))],
    ]
    late = [(5, 5, 2, None, None, T(2020, 1, 1, 18, 40)), (6, 6, 1, None, None, T(2020, 1, 1, 19, 1))]
    for i, rows in enumerate(files):
        _lines(spark, rows).coalesce(1).write.mode("append").parquet(table)
    output = os.path.join(root, "out")
    checkpoint = os.path.join(root, "ck")
    first = live.hourly_volume_stream(spark, root, output, checkpoint, max_files_per_trigger=1, buckets=4)
    got = {r.hour_start: r.num_of_pizzas for r in first.collect()}
    assert got == {T(2020, 1, 1, 18): 2, T(2020, 1, 1, 19): 1, T(2020, 1, 2, 0): 1, T(2020, 1, 5, 12): 1}
    _lines(spark, late).coalesce(1).write.mode("append").parquet(table)
    second = live.hourly_volume_stream(spark, root, output, checkpoint, max_files_per_trigger=1, buckets=4)
    got = {r.hour_start: r.num_of_pizzas for r in second.collect()}
    assert got == {T(2020, 1, 1, 18): 3, T(2020, 1, 1, 19): 2, T(2020, 1, 2, 0): 1, T(2020, 1, 5, 12): 1}


def test_upsert_is_idempotent_and_keeps_untouched_keys(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "t")
    first = spark.createDataFrame([(k, k * 10) for k in range(20)], "k long, v long")
    upsert(first, path, ["k"], buckets=4)
    batch = spark.createDataFrame([(3, 1), (25, 2)], "k long, v long")
    upsert(batch, path, ["k"], buckets=4)
    upsert(batch, path, ["k"], buckets=4)  # a replayed micro-batch changes nothing
    got = {r.k: r.v for r in read_current(spark, path).collect()}
    want = {k: k * 10 for k in range(20)}
    want.update({3: 1, 25: 2})
    assert got == want


@pytest.mark.parametrize("step", ["write_folder", "commit"])
def test_a_batch_cut_off_at_any_step_loses_no_row(spark, monkeypatch, step):
    path = os.path.join(tempfile.mkdtemp(prefix="upsert-cut-"), "t")
    upsert(spark.range(20).selectExpr("id AS k", "id AS v"), path, ["k"], buckets=4)
    batch = spark.createDataFrame([(3, 100), (25, 2)], "k long, v long")
    done = getattr(UPSERT_MODULE, step)

    def cut_off(*args):
        if step == "write_folder":  # all files are there, but nobody is told
            done(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(UPSERT_MODULE, step, cut_off)
        with pytest.raises(KeyboardInterrupt):
            upsert(batch, path, ["k"], buckets=4)
    assert {r.k: r.v for r in read_current(spark, path).collect()} == {k: k for k in range(20)}
    upsert(batch, path, ["k"], buckets=4)
    assert {r.k: r.v for r in read_current(spark, path).collect()} == {k: k for k in range(20)} | {3: 100, 25: 2}


def test_a_batch_is_computed_once_and_leaves_no_copies(spark):
    root = tempfile.mkdtemp(prefix="upsert-once-")
    upsert(spark.range(20).selectExpr("id AS k", "id AS v"), f"{root}/t", ["k"], buckets=4)
    computed = spark.sparkContext.accumulator(0)

    def count(rows):
        for row in rows:
            computed.add(1)
            yield row

    before = {f for f, _, _ in os.walk(checkpoint_root(spark).removeprefix("file:"))}
    batch = spark.createDataFrame(spark.sparkContext.parallelize([(3, 1), (25, 2)], 1).mapPartitions(count), "k long, v long")
    upsert(batch, f"{root}/t", ["k"], buckets=4)
    assert computed.value == 2 and read_current(spark, f"{root}/t").count() == 21
    assert {f for f, _, _ in os.walk(checkpoint_root(spark).removeprefix("file:"))} == before


def test_balance_aggregate_matches_batch_rules(spark):
    txns = spark.createDataFrame(
        [
            (1, 7, dt.date(2020, 1, 3), "deposit", 100),
            (2, 7, dt.date(2020, 1, 1), "purchase", 30),  # back-dated
            (3, 7, dt.date(2020, 1, 2), "refund", 5),  # unknown types add their amount
            (4, 7, dt.date(2020, 1, 4), "withdrawal", None),
        ],
        SCHEMAS["account_txns"],
    )
    (row,) = live.balance_aggregate(txns).collect()
    assert (row.balance, row.last_txn_date, row.txn_count) == (75, dt.date(2020, 1, 4), 4)
    assert live.balance_aggregate(txns).where(F.col("customer_id") == 8).count() == 0
