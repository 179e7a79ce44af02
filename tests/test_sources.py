"""Readers: declared tables are read only when a job uses them, with their footers checked."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException

from tests.conftest import data_dir
from tillroll.plans import ledger as B
from tillroll.plans.named import publish_tables
from tillroll.sources import SCHEMAS, SchemaMismatch, read_stored, read_table, replace_table


def _write_txns(spark, folder):
    rows = [(1, 7, dt.date(2020, 1, 1), "deposit", 5), (2, 7, dt.date(2020, 1, 2), "purchase", 3)]
    spark.createDataFrame(rows, SCHEMAS["account_txns"]).write.mode("overwrite").parquet(
        os.path.join(folder, "account_txns.parquet")
    )


def test_tables_are_read_when_first_used(spark, tmp_root):
    folder = os.path.join(tmp_root, "only_txns")
    _write_txns(spark, folder)
    tables = B.load(spark, folder)
    # The allocation table is absent; a job on transactions alone never touches it.
    assert [tuple(r) for r in B.closing_balance(tables.txns).collect()] == [(7, dt.date(2020, 1, 31), 2)]
    with pytest.raises(AnalysisException):
        tables.nodes


def test_given_frames_are_used_and_unknown_names_rejected(spark):
    txns = spark.createDataFrame([], SCHEMAS["account_txns"])
    tables = B.LedgerTables(txns=txns)
    assert tables.txns is txns
    with pytest.raises(AttributeError):
        tables.nodes
    with pytest.raises(TypeError):
        B.LedgerTables(ledger=txns)


def test_read_table_keeps_declared_columns_and_order(spark, tmp_root):
    folder = os.path.join(tmp_root, "wide_txns")
    wide = spark.createDataFrame(
        [("x", 5, "deposit", dt.date(2020, 1, 1), 7, 1)],
        "note string, txn_amount long, txn_type string, txn_date date, customer_id long, txn_id long",
    )
    wide.write.mode("overwrite").parquet(os.path.join(folder, "account_txns.parquet"))
    df = read_table(spark, folder, "account_txns")
    assert df.columns == SCHEMAS["account_txns"].fieldNames()
    assert [tuple(r) for r in df.collect()] == [(1, 7, dt.date(2020, 1, 1), "deposit", 5)]


def test_missing_column_is_rejected(spark, tmp_root):
    folder = os.path.join(tmp_root, "narrow_txns")
    spark.createDataFrame([(1, 7)], "txn_id long, customer_id long").write.mode("overwrite").parquet(
        os.path.join(folder, "account_txns.parquet")
    )
    with pytest.raises(SchemaMismatch, match="missing column 'txn_date'"):
        read_table(spark, folder, "account_txns")


def test_checkpoint_root_is_the_folder_not_the_application_subfolder(spark):
    from tillroll.sources import checkpoint_root

    root = checkpoint_root(spark)
    current = spark.sparkContext.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        assert root == configured.rstrip("/")
    else:
        # Spark files each application's checkpoints in a fresh subfolder; streams keep their
        # progress under the stable folder above it.
        assert current.startswith(root + "/")
        assert "/" not in current[len(root) + 1 :].strip("/")


def test_stored_tables_are_kept_per_source_and_survive_a_failed_run(spark):
    one, two = spark.range(3), spark.range(5)
    first = replace_table(one, "test_versions", "folder/one")
    second = replace_table(two, "test_versions", "folder/two")
    assert (first.count(), second.count(), spark.table("test_versions").count()) == (3, 5, 5)
    with pytest.raises(Exception, match="made up"):
        replace_table(one.selectExpr("raise_error('made up') AS id"), "test_versions", "folder/one")
    assert read_stored(spark, "test_versions", "folder/one").count() == 3
    newer = replace_table(two, "test_versions", "folder/one")
    assert first.count() == 3 and newer.count() == read_stored(spark, "test_versions", "folder/one/").count() == 5
    with pytest.raises(FileNotFoundError):
        read_stored(spark, "test_versions", "folder/three")


def test_published_tables_are_read_by_name(spark):
    folder = data_dir("sf0.001")
    counts = {r.table_name: r.row_count for r in publish_tables(spark, folder).collect()}
    assert len(counts) == 7
    assert counts == {name: spark.table(name).count() for name in counts}
    assert counts["couriers"] == read_table(spark, folder, "couriers").count()
    assert spark.table("clean_weekly_sales").columns[:2] == ["week_date", "week_number"]
