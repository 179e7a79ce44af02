"""Declared schemas of every input table.

Readers never infer types: each table is read with the schema below and checked against the
file's own footer first, so a missing column or a changed type fails the job at planning time
instead of silently producing NULLs.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


LONG, INT, STR, DATE = T.LongType(), T.IntegerType(), T.StringType(), T.DateType()
TS_NTZ = T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    # Loyalty
    "diner_menu": _schema(("product_id", INT), ("product_name", STR), ("price", INT)),
    "diner_members": _schema(("customer_id", LONG), ("join_date", DATE)),
    "diner_purchases": _schema(("customer_id", LONG), ("order_date", DATE), ("product_id", INT)),
    # Delivery
    "pizza_recipes": _schema(("pizza_id", INT), ("pizza_name", STR), ("toppings", STR)),
    "pizza_toppings": _schema(("topping_id", INT), ("topping_name", STR)),
    "couriers": _schema(("runner_id", LONG), ("registration_date", DATE)),
    "pizza_order_lines": _schema(
        ("order_id", LONG),
        ("customer_id", LONG),
        ("pizza_id", INT),
        ("exclusions", STR),
        ("extras", STR),
        ("order_time", TS_NTZ),
    ),
    "courier_runs": _schema(
        ("order_id", LONG),
        ("runner_id", LONG),
        ("pickup_time", STR),
        ("distance", STR),
        ("duration", STR),
        ("cancellation", STR),
        ("rating", INT),
    ),
    # Subscriptions
    "plans": _schema(("plan_id", LONG), ("plan_name", STR), ("price_cents", LONG)),
    "plan_events": _schema(("customer_id", LONG), ("plan_id", INT), ("start_date", DATE)),
    # Ledger
    "node_allocations": _schema(
        ("customer_id", LONG),
        ("region_id", INT),
        ("region_name", STR),
        ("node_id", INT),
        ("start_date", DATE),
        ("end_date", DATE),
    ),
    "account_txns": _schema(
        ("txn_id", LONG),
        ("customer_id", LONG),
        ("txn_date", DATE),
        ("txn_type", STR),
        ("txn_amount", LONG),
    ),
    # Retail
    "weekly_sales_raw": _schema(
        ("week_date", STR),
        ("region", STR),
        ("platform", STR),
        ("segment", STR),
        ("customer_type", STR),
        ("transactions", LONG),
        ("sales", LONG),
    ),
}
