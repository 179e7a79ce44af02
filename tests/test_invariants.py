"""Invariants across jobs, and plan checks over every batch job."""

from __future__ import annotations

import inspect
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.operators import before_after
from tillroll.plans import delivery, ledger, loyalty, retail, subscriptions

MODULES = [loyalty, delivery, subscriptions, ledger, retail]


def _jobs():
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and (name.endswith("_job") or name == "scan"):
                yield f"{module.__name__.rsplit('.', 1)[-1]}.{name}", fn


JOBS = dict(_jobs())


def test_shares_total_one_hundred(spark):
    path = data_dir("sf0.01")
    sales = retail.clean_sales(retail.load(spark, path))
    for df, group in (
        (retail.platform_share(sales), "month_name"),
        (retail.demographic_share(sales), "calendar_year"),
    ):
        totals = df.groupBy(group).agg(F.sum("percentage_of_sales").alias("t"), F.count("*").alias("n")).collect()
        for row in totals:
            assert abs(row.t - 100.0) <= 0.005 * row.n + 1e-9
    events = subscriptions.load(spark, path)
    for df, col in (
        (subscriptions.post_trial_mix(events), "percent_of_plans"),
        (subscriptions.plan_snapshot(events), "percentage_of_plans"),
    ):
        rows = df.collect()
        assert abs(sum(r[col] for r in rows) - 100.0) <= 0.005 * len(rows) + 1e-9


def test_closing_balance_is_last_running_balance(spark):
    txns = ledger.load(spark, data_dir("odd")).txns
    running = ledger.running_balance(txns).collect()
    last: dict[int, tuple] = {}
    for r in running:
        k = (r.txn_date, r.txn_id)
        if r.customer_id not in last or k > last[r.customer_id][0]:
            last[r.customer_id] = (k, r.cum_sum)
    closing = {r.customer_id: r.ending_balance for r in ledger.closing_balance(txns).collect()}
    assert closing == {c: v for c, (_, v) in last.items()}


def test_snapshot_counts_every_customer_seen_by_the_date(spark):
    events = subscriptions.load(spark, data_dir("odd"))
    seen = events.where(F.col("start_date") <= F.lit(subscriptions.AS_OF)).select("customer_id").distinct().count()
    counted = sum(r.customer_count for r in subscriptions.plan_snapshot(events).collect())
    assert counted == seen


def test_labels_and_ingredient_lists_keep_the_line_count(spark):
    t = delivery.load(spark, data_dir("odd"))
    with_recipe = t.lines.join(t.recipes, "pizza_id", "left_semi").count()
    assert delivery.item_label(t).count() == with_recipe
    assert delivery.ingredient_list(t).count() == with_recipe


def test_repartitioning_changes_no_result(spark):
    t = ledger.load(spark, data_dir("odd"))
    shuffled = t.txns.repartition(7, "txn_date")
    for fn in (
        ledger.running_balance,
        ledger.balance_stats,
        ledger.month_end_balance,
        ledger.alloc_interest,
        ledger.alloc_prior_balance,
        ledger.alloc_trailing_balance,
    ):
        a = sorted(map(tuple, fn(t.txns).collect()))
        b = sorted(map(tuple, fn(shuffled).collect()))
        assert a == b, fn.__name__
    events = subscriptions.load(spark, data_dir("odd"))
    spread = events.repartition(5)
    for fn in (subscriptions.post_trial_mix, subscriptions.days_to_annual, subscriptions.downgrades):
        assert sorted(map(tuple, fn(events).collect())) == sorted(map(tuple, fn(spread).collect())), fn.__name__


def test_before_after_rejects_spans_that_leave_the_year(spark):
    df = spark.createDataFrame([(2020, 3, 10)], "y int, w int, v long")
    with pytest.raises(ValueError):
        before_after(df, "y", "w", "v", 5, [6])
    with pytest.raises(ValueError):
        before_after(df, "y", "w", "v", 50, [12])
    assert before_after(df, "y", "w", "v", 5, [4]).count() == 1


AGGREGATES = ("HashAggregate", "ObjectHashAggregate", "SortAggregate")
PASS_THROUGH = ("Project", "Filter", "Sort")


def _op(line: str) -> str:
    """The operator of a plan line, without the tree drawing (nested subqueries add more)."""
    return line.lstrip(" :+-").strip()


def single_partition_inputs(plan: str) -> list[str]:
    """For each exchange to a single partition, the first operator below it that is not a
    projection, filter or sort."""
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            for below in lines[i + 1 :]:
                op = _op(below)
                if not op.startswith(PASS_THROUGH):
                    found.append(op)
                    break
    return found


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_python_udf_product_or_fact_sized_single_partition(spark, name):
    df = JOBS[name](spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for banned in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, f"{name}: {banned}"
    for below in single_partition_inputs(plan):
        assert below.startswith(AGGREGATES) or below.startswith("TakeOrderedAndProject"), f"{name}: {below}"


def test_every_job_is_checked():
    per_module = defaultdict(int)
    for name in JOBS:
        per_module[name.split(".")[0]] += 1
    assert per_module == {"loyalty": 18, "delivery": 38, "subscriptions": 21, "ledger": 30, "retail": 20}


@pytest.mark.parametrize(
    "job,read_schema,pushed",
    [
        (ledger.unique_nodes_job, "struct<node_id:int>", "IsNotNull(node_id)"),
        (
            subscriptions.annual_upgrades_job,
            "struct<customer_id:bigint,plan_id:int,start_date:date>",
            "EqualTo(plan_id,3)",
        ),
        (delivery.hourly_volume_job, "struct<order_time:timestamp_ntz>", None),
        (loyalty.visit_days_job, "struct<customer_id:bigint,order_date:date>", None),
    ],
    ids=["unique_nodes", "annual_upgrades", "hourly_volume", "visit_days"],
)
def test_scans_read_only_needed_columns_and_push_filters(spark, job, read_schema, pushed):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas == [read_schema]
    if pushed:
        assert pushed in plan


@pytest.mark.parametrize(
    "job",
    [delivery.order_summary_job, delivery.top_extra_job, ledger.growth_share_job, loyalty.member_rank_job],
    ids=["order_summary", "top_extra", "growth_share", "member_rank"],
)
def test_reports_read_each_input_once(spark, job):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    tables = re.findall(r"Location: [^\n]*?/(\w+)\.parquet\]", plan)
    assert tables and len(tables) == len(set(tables)), tables
