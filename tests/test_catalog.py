"""Tables stored by name: appended to, found by later sessions, dropped, and never left half written."""

from __future__ import annotations

import subprocess
import sys

import pytest
from pyspark.sql import types as T

from tests.conftest import assert_same_rows, data_dir, duck
from tillroll.plans import named
from tillroll.sources import (
    NoSuchTable,
    SchemaMismatch,
    append_rows,
    attach_tables,
    catalog,
    create_table,
    drop_table,
    name_files,
    open_table,
    replace_rows,
    table_names,
    versions,
)

KIND = T.StructType().add("id", T.LongType()).add("year", T.IntegerType())


def _rows(spark, *rows):
    return spark.createDataFrame(rows, KIND)


def _held(spark, name):
    return sorted(tuple(r) for r in open_table(spark, name).collect())


def test_appended_rows_are_read_with_the_old_ones(spark):
    create_table(spark, "test_appended", KIND, ["year"])
    assert _held(spark, "test_appended") == []
    append_rows(_rows(spark, (1, 2019), (2, 2020)), "test_appended")
    before = open_table(spark, "test_appended")
    # Columns go by name; repeated rows and nulls are kept.
    append_rows(_rows(spark, (1, 2019), (None, None)).select("year", "id"), "test_appended")
    append_rows(_rows(spark), "test_appended")
    assert sorted(map(str, open_table(spark, "test_appended").collect())) == sorted(
        map(str, _rows(spark, (1, 2019), (2, 2020), (1, 2019), (None, None)).collect())
    )
    assert before.count() == 2
    assert spark.table("test_appended").where("year = 2019").count() == 2
    plan = open_table(spark, "test_appended").where("year = 2019")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(year" in plan


def test_a_failed_append_changes_nothing(spark, monkeypatch):
    replace_rows(_rows(spark, (1, 2019)), "test_failed")
    with pytest.raises(SchemaMismatch):
        append_rows(spark.range(3), "test_failed")
    with pytest.raises(SchemaMismatch):
        append_rows(_rows(spark).selectExpr("id", "year", "1 AS more"), "test_failed")
    with pytest.raises(Exception, match="made up"):
        append_rows(_rows(spark, (2, 2019)).selectExpr("id", "CAST(raise_error('made up') AS int) AS year"), "test_failed")
    with monkeypatch.context() as patch:
        patch.setattr(catalog, "commit", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            append_rows(_rows(spark, (2, 2019)), "test_failed")
    assert _held(spark, "test_failed") == [(1, 2019)]


def test_two_writers_lose_no_rows(spark, monkeypatch):
    create_table(spark, "test_two_writers", KIND)
    first, commit = [True], catalog.commit

    def with_another(*args):
        if first.pop() if first else False:
            append_rows(_rows(spark, (2, 2020)), "test_two_writers")
        return commit(*args)

    monkeypatch.setattr(catalog, "commit", with_another)
    append_rows(_rows(spark, (1, 2019)), "test_two_writers")
    assert _held(spark, "test_two_writers") == [(1, 2019), (2, 2020)]
    folder = catalog.table_folder(spark, "test_two_writers")
    with pytest.raises(versions.VersionTaken):
        commit(spark, folder, versions.Version(1))


def test_a_dropped_table_is_gone_and_its_name_is_free(spark):
    replace_rows(_rows(spark, (1, 2019)), "test_dropped")
    held = open_table(spark, "test_dropped")
    assert drop_table(spark, "TEST_dropped") and not drop_table(spark, "test_dropped")
    assert "test_dropped" not in table_names(spark) and not spark.catalog.tableExists("test_dropped")
    for use in (lambda: open_table(spark, "test_dropped"), lambda: append_rows(_rows(spark), "test_dropped")):
        with pytest.raises(NoSuchTable):
            use()
    assert held.count() == 1
    create_table(spark, "test_dropped", KIND)
    assert _held(spark, "test_dropped") == []
    with pytest.raises(ValueError):
        create_table(spark, "../elsewhere", KIND)


def test_files_get_a_name_where_they_lie(spark, tmp_root):
    path = f"{tmp_root}/named_files.parquet"
    _rows(spark, (1, 2019)).write.parquet(path)
    name_files(spark, "test_files", path)
    append_rows(_rows(spark, (2, 2020)), "test_files")
    assert _held(spark, "test_files") == [(1, 2019), (2, 2020)]
    assert spark.read.parquet(path).count() == 1


OTHER_SESSION = """
import sys
from pyspark.sql import SparkSession
from tillroll.sources import attach_tables, drop_table
spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
         .config("spark.sql.warehouse.dir", sys.argv[1]).getOrCreate())
assert "test_sessions" in attach_tables(spark)
print("found", spark.sql("SELECT SUM(id) FROM test_sessions").first()[0])
drop_table(spark, "test_sessions")
"""


def test_another_session_finds_a_table_by_name_and_drops_it(spark):
    replace_rows(_rows(spark, (1, 2019)), "test_sessions")
    append_rows(_rows(spark, (41, 2020)), "test_sessions")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    done = subprocess.run(
        [sys.executable, "-c", OTHER_SESSION, warehouse], capture_output=True, text=True, timeout=300
    )
    assert "found 42" in done.stdout, done.stderr
    assert "test_sessions" not in attach_tables(spark)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_yearly_loads_match_duckdb(spark, table_set):
    path = data_dir(table_set)
    for _ in range(2):  # the same again when run again
        assert_same_rows(named.stored_tables_load_job(spark, path), duck(path), named.STORED_TABLES_LOAD_SQL)
    assert open_table(spark, "clean_weekly_sales").columns == named.retail.CLEAN_COLUMNS
    assert open_table(spark, "runner_ratings").columns == named.delivery.RATING_COLUMNS
