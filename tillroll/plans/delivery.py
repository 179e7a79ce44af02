"""Pizza delivery service: order volumes, courier performance, recipes and revenue.

Inputs: ``pizza_order_lines`` (one row per pizza, no key, hand-keyed exclusion/extra lists, one
catering customer holding a large share), ``courier_runs`` (at most one run per order, every
measure keyed in as text), ``couriers`` and two small fixed catalogs, ``pizza_recipes`` and
``pizza_toppings``.

Plan shape:

- Raw text is cleaned once, in the scan's projection (``clean_runs``, ``parsed_lines``).
- "Delivered" means the run's distance text starts with a number. Lines are matched to
  delivered orders with a semi join on ``order_id`` (an order holds at most a few lines, so the
  key carries no skew); per-order facts are pre-aggregated before any join with runs.
- Topping ids resolve to names through a size-checked literal map (``operators.bom``), so no
  line is shuffled to find a name; recipes join through Spark's size-checked broadcast.
- Money is summed in decimal and formatted once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import (
    bad_tokens_of,
    clean_text,
    day_of_month_week,
    id_list,
    ids_of,
    leading_decimal,
    leading_int,
    null_if_missing,
    parsed_list,
    parse_timestamp,
    percent,
    ratio_half_up,
    round_half_up,
    trunc_div,
    weekday_name,
)
from tillroll.operators import counted, top_k
from tillroll.operators.bom import NAME_MAP, known, multiset_counts, names_of, with_name_map
from tillroll.sources import TableSet, read_stored, replace_table, replace_with_quarantine

# Prices: the premium pizza and its price, the price of any other pizza, extras, and the
# courier's pay per km.
PREMIUM_PIZZA = "Meatlovers"
PREMIUM_PRICE = 12
STANDARD_PRICE = 10
EXTRA_PRICE = 1
CHEESE = "Cheese"
CHEESE_EXTRA_PRICE = 2
PAY_PER_KM = "0.30"
# Joins a repeat count to a topping name in ingredient lists: 2*Bacon.
REPEAT_MARKER = "*"
# Display names used by the order label: the premium pizza's label and the label of any other.
PREMIUM_LABEL = "Meat Lovers"
OTHER_LABEL = "Vegetarian"


class DeliveryTables(TableSet):
    lines: DataFrame
    runs: DataFrame
    couriers: DataFrame
    recipes: DataFrame
    toppings: DataFrame

    TABLES = {
        "lines": "pizza_order_lines",
        "runs": "courier_runs",
        "couriers": "couriers",
        "recipes": "pizza_recipes",
        "toppings": "pizza_toppings",
    }


def load(spark: SparkSession, data_dir: str) -> DeliveryTables:
    """The delivery inputs, each read with its declared schema when a job first uses it."""
    return DeliveryTables.read(spark, data_dir)


# --- cleaning ----------------------------------------------------------------------------------


def clean_lines(lines: DataFrame) -> DataFrame:
    """Exclusions and extras become NULL when missing (NULL, '' or 'null'); all else unchanged."""
    return lines.select(
        "order_id",
        "customer_id",
        "pizza_id",
        null_if_missing("exclusions").alias("exclusions"),
        null_if_missing("extras").alias("extras"),
        "order_time",
    )


def clean_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the order lines and store them as table ``delivery_clean_lines``."""
    return replace_table(clean_lines(load(spark, data_dir).lines), "delivery_clean_lines", data_dir)


def typed_runs(runs: DataFrame) -> DataFrame:
    """Runs with typed measures plus ``distance_dec`` (exact decimal km) and ``unreadable``.

    ``unreadable`` names the measures whose non-missing text could not be read.
    """
    pickup = clean_text("pickup_time")
    distance = clean_text("distance")
    duration = clean_text("duration")
    pickup_ts = parse_timestamp(pickup)
    dist = leading_decimal(distance)
    dur = leading_int(duration)
    problems = F.concat_ws(
        ",",
        F.when(pickup.isNotNull() & pickup_ts.isNull(), F.lit("pickup_time")),
        F.when(distance.isNotNull() & dist.isNull(), F.lit("distance")),
        F.when(duration.isNotNull() & dur.isNull(), F.lit("duration")),
    )
    return runs.select(
        "order_id",
        "runner_id",
        pickup_ts.alias("pickup_time"),
        dist.cast("double").alias("distance_km"),
        dur.alias("duration_min"),
        clean_text("cancellation").alias("cancellation"),
        dist.alias("distance_dec"),
        "rating",
        F.when(problems != "", problems).alias("unreadable"),
    )


RUN_COLUMNS = ["order_id", "runner_id", "pickup_time", "distance_km", "duration_min", "cancellation"]


def clean_runs(runs: DataFrame) -> DataFrame:
    """One typed row per run: pickup time, km, minutes and the cancellation text."""
    return typed_runs(runs).select(*RUN_COLUMNS)


def clean_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store cleaned runs as ``delivery_clean_runs``; unreadable measures are reported in the
    stored ``unreadable`` column and listed by ``unreadable_runs``."""
    typed = typed_runs(load(spark, data_dir).runs).select(*RUN_COLUMNS, "unreadable")
    stored = replace_table(typed, "delivery_clean_runs", data_dir)
    return stored.select(*RUN_COLUMNS)


def unreadable_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of the stored clean table whose distance, duration or pickup text was unreadable."""
    return read_stored(spark, "delivery_clean_runs", data_dir).where(F.col("unreadable").isNotNull())


def scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and check every delivery input, register each under its name, return the courier register."""
    tables = load(spark, data_dir)
    for attr, name in tables.TABLES.items():
        getattr(tables, attr).createOrReplaceTempView(name)
    return tables.couriers.select("runner_id", "registration_date")


# --- shared derived frames ---------------------------------------------------------------------


def delivered_orders(runs: DataFrame) -> DataFrame:
    """Order ids whose run has a readable distance."""
    return typed_runs(runs).where(F.col("distance_dec").isNotNull()).select("order_id")


def delivered_lines(t: DeliveryTables) -> DataFrame:
    """Cleaned lines of delivered orders, repeats kept."""
    return clean_lines(t.lines).join(delivered_orders(t.runs), "order_id", "left_semi")


def order_facts(lines: DataFrame) -> DataFrame:
    """One row per order: its time, customer and number of lines.

    Lines that share an order's id but name several customers or times are one order, which has the
    smallest customer id and the earliest time.
    """
    return lines.groupBy("order_id").agg(
        F.min("order_time").alias("order_time"),
        F.min("customer_id").alias("customer_id"),
        F.count(F.lit(1)).alias("pizzas"),
    )


def _wait_minutes(order_time: Column, pickup: Column) -> Column:
    return F.timestamp_diff("MINUTE", order_time, pickup)


def order_waits(t: DeliveryTables) -> DataFrame:
    """Per order with lines: runner, size, wait in whole minutes (NULL without pickup), duration."""
    runs = typed_runs(t.runs)
    return order_facts(t.lines).join(runs, "order_id", "left").select(
        "order_id",
        "runner_id",
        "pizzas",
        "order_time",
        _wait_minutes(F.col("order_time"), F.col("pickup_time")).alias("wait"),
        "duration_min",
    )


def _with_recipes(lines: DataFrame, recipes: DataFrame) -> DataFrame:
    return lines.join(recipes.select("pizza_id", "pizza_name", "toppings"), "pizza_id")


def _base_price() -> Column:
    return F.when(F.col("pizza_name") == PREMIUM_PIZZA, F.lit(PREMIUM_PRICE)).otherwise(
        F.lit(STANDARD_PRICE)
    )


def _dollars(total: Column, formatted: bool = True) -> Column:
    """Money as the reports print it, '$ ' and the number; ``formatted=False`` keeps the number."""
    return F.concat(F.lit("$ "), total.cast("string")) if formatted else total


# --- volumes -----------------------------------------------------------------------------------


def item_count(lines: DataFrame) -> DataFrame:
    """Pizzas ordered: every order line counts, cancelled orders included."""
    return lines.agg(F.count("pizza_id").alias("num_of_pizza_ordered"))


def item_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_count(load(spark, data_dir).lines)


def order_count(lines: DataFrame) -> DataFrame:
    """Distinct customer orders among the lines."""
    return lines.agg(F.count_distinct("order_id").alias("unique_customer_orders"))


def order_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_count(load(spark, data_dir).lines)


def orders_by_runner(runs: DataFrame) -> DataFrame:
    """Distinct delivered orders per courier, unregistered couriers included."""
    delivered = typed_runs(runs).where(F.col("distance_dec").isNotNull())
    return delivered.groupBy("runner_id").agg(
        F.count_distinct("order_id").alias("num_of_orders_delivered")
    )


def orders_by_runner_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_by_runner(load(spark, data_dir).runs)


def items_by_type(t: DeliveryTables) -> DataFrame:
    """Delivered pizzas per pizza id."""
    return delivered_lines(t).groupBy("pizza_id").agg(F.count(F.lit(1)).alias("num_of_pizzas"))


def items_by_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return items_by_type(load(spark, data_dir))


def customer_mix(t: DeliveryTables) -> DataFrame:
    """Lines per customer and pizza name, cancelled orders included."""
    counts = t.lines.groupBy("customer_id", "pizza_id").agg(F.count(F.lit(1)).alias("num_of_pizzas"))
    return counts.join(t.recipes, "pizza_id").select("customer_id", "pizza_name", "num_of_pizzas")


def customer_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_mix(load(spark, data_dir))


def largest_order(lines: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """The order with the most pizzas, ties to the smaller id.

    All orders count, cancelled ones included; pass ``runs`` to count delivered orders only.
    """
    if runs is not None:
        lines = lines.join(delivered_orders(runs), "order_id", "left_semi")
    counts = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("maximum_num_of_pizzas"))
    return top_k(counts, [F.desc("maximum_num_of_pizzas"), F.asc("order_id")], 1)


def largest_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return largest_order(load(spark, data_dir).lines)


def change_split(t: DeliveryTables) -> DataFrame:
    """Delivered lines per customer, split into 'change' and 'no_change'."""
    lines = delivered_lines(t)
    changed = F.col("exclusions").isNotNull() | F.col("extras").isNotNull()
    label = F.when(changed, "change").otherwise("no_change")
    return lines.groupBy("customer_id", label.alias("pizzas_with")).agg(
        F.count(F.lit(1)).alias("num_of_pizzas")
    )


def change_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return change_split(load(spark, data_dir))


def both_changes(t: DeliveryTables) -> DataFrame:
    """Delivered pizzas that carry both exclusions and extras."""
    both = F.col("exclusions").isNotNull() & F.col("extras").isNotNull()
    return delivered_lines(t).agg(
        F.count(F.when(both, F.lit(1))).alias("pizzas_delivered_with_exclusions_and_extras")
    )


def both_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return both_changes(load(spark, data_dir))


def hourly_volume(lines: DataFrame) -> DataFrame:
    """Pizzas ordered per hour of the day (0-23), days merged."""
    return lines.groupBy(F.hour("order_time").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("num_of_pizzas")
    )


def hourly_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_volume(load(spark, data_dir).lines)


def weekday_volume(lines: DataFrame) -> DataFrame:
    """Distinct orders per weekday name of the order time."""
    return lines.groupBy(weekday_name("order_time").alias("day_of_week")).agg(
        F.count_distinct("order_id").alias("num_of_orders")
    )


def weekday_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekday_volume(load(spark, data_dir).lines)


def weekly_signups(couriers: DataFrame, anchor: dt.date | None = None) -> DataFrame:
    """Registrations per week number taken from the day of month alone (months merge).

    With ``anchor``, weeks are instead 7-day blocks counted from that date (week 1 holds the
    anchor and the six days after it).
    """
    if anchor is None:
        week = day_of_month_week("registration_date")
    else:
        week = (F.floor(F.datediff("registration_date", F.lit(anchor)) / 7) + 1).cast("int")
    return couriers.groupBy(week.alias("week_number")).agg(
        F.count(F.lit(1)).alias("runners_registered")
    )


def weekly_signups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_signups(load(spark, data_dir).couriers)


def weekly_signups_by_date(couriers: DataFrame) -> DataFrame:
    """Registrations per 7-day block counted from 1 January of the registration year."""
    day = F.col("registration_date")
    return couriers.groupBy(
        F.year(day).cast("int").alias("registration_year"),
        (F.floor((F.dayofyear(day) - 1) / 7) + 1).cast("int").alias("week_number"),
    ).agg(F.count(F.lit(1)).cast("long").alias("runners_registered"))


def weekly_signups_by_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_signups_by_date(load(spark, data_dir).couriers)


WEEKLY_SIGNUPS_BY_DATE_SQL = """
SELECT CAST(year(registration_date) AS INTEGER) AS registration_year,
       CAST((dayofyear(registration_date) - 1) // 7 + 1 AS INTEGER) AS week_number,
       CAST(COUNT(*) AS BIGINT) AS runners_registered
FROM couriers GROUP BY 1, 2
"""


# --- timing and speed --------------------------------------------------------------------------


def pickup_wait(t: DeliveryTables) -> DataFrame:
    """Truncated mean wait per courier, each picked-up order once, from its earliest order time."""
    waits = order_waits(t).where(F.col("wait").isNotNull())
    per_runner = waits.groupBy("runner_id").agg(F.sum("wait").alias("s"), F.count(F.lit(1)).alias("c"))
    return per_runner.select("runner_id", trunc_div("s", "c").alias("avg_pickup_time"))


def pickup_wait_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pickup_wait(load(spark, data_dir))


def prep_by_size(t: DeliveryTables) -> DataFrame:
    """Truncated mean wait by order size; NULL for sizes never picked up.

    An order's size is the number of all lines with its id, whichever customer they name.
    """
    per_size = order_waits(t).groupBy(F.col("pizzas").alias("pizzas_ordered")).agg(
        F.sum("wait").alias("s"), F.count("wait").alias("c")
    )
    return per_size.select("pizzas_ordered", trunc_div("s", "c").alias("avg_time_to_prepare_pizza"))


def prep_by_size_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep_by_size(load(spark, data_dir))


def customer_distance(t: DeliveryTables, per_order: bool = False) -> DataFrame:
    """Mean km per customer over lines (an order of n pizzas counts n times), 2 decimals.

    ``per_order=True`` weighs every delivered order once, whatever its size.
    """
    weight = F.lit(1) if per_order else F.count(F.lit(1))
    per_order = t.lines.groupBy("order_id", "customer_id").agg(weight.alias("n"))
    runs = typed_runs(t.runs).where(F.col("distance_dec").isNotNull())
    micro_km = (F.col("distance_dec") * F.lit(1_000_000)).cast("decimal(38,0)")
    joined = per_order.join(runs.select("order_id", micro_km.alias("micro_km")), "order_id")
    per_customer = joined.groupBy("customer_id").agg(
        F.sum(F.col("micro_km") * F.col("n")).alias("num"), F.sum("n").alias("den")
    )
    mean = ratio_half_up(F.col("num"), F.col("den") * F.lit(1_000_000), scale=2)
    return per_customer.select("customer_id", mean.alias("avg_distance_travelled"))


def customer_distance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_distance(load(spark, data_dir))


def time_range(t: DeliveryTables) -> DataFrame:
    """Longest minus shortest (wait + ride minutes) over order lines with both figures.

    The lines of an order may have several times: its first line waited longest, its last least.
    """
    times = t.lines.groupBy("order_id").agg(F.min("order_time").alias("first"), F.max("order_time").alias("last"))
    runs = times.join(typed_runs(t.runs), "order_id")
    longest, shortest = (
        _wait_minutes(F.col(time), F.col("pickup_time")) + F.col("duration_min") for time in ("first", "last")
    )
    return runs.agg((F.max(longest) - F.min(shortest)).cast("long").alias("delivery_time_range"))


def time_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_range(load(spark, data_dir))


def _speed() -> Column:
    dur = F.col("duration_min")
    return F.when(dur.isNotNull() & (dur != 0), F.col("distance_km") / (dur / F.lit(60.0)))


def runner_speed(runs: DataFrame) -> DataFrame:
    """Delivered runs per courier and the mean per-run km/h, 2 decimals."""
    delivered = typed_runs(runs).where(F.col("distance_dec").isNotNull())
    return delivered.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("num_of_orders"),
        round_half_up(F.avg(_speed()), 2).alias("runner_speed_km_h"),
    )


def runner_speed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return runner_speed(load(spark, data_dir).runs)


def success_rate(runs: DataFrame) -> DataFrame:
    """Percent of each courier's runs that were delivered, unrounded."""
    typed = typed_runs(runs)
    return typed.groupBy("runner_id").agg(
        percent(F.count("distance_dec"), F.count(F.lit(1))).alias("percentage_of_successful_delivery")
    )


def success_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return success_rate(load(spark, data_dir).runs)


# --- recipes and toppings ----------------------------------------------------------------------


def recipe_items(t: DeliveryTables) -> DataFrame:
    """One row per recipe and listed topping id found in the catalog."""
    ids = t.recipes.select("pizza_name", F.explode(id_list("toppings")).alias("topping_id"))
    return ids.join(t.toppings, "topping_id").select(
        "pizza_name", F.col("topping_name").alias("standard_ingredients")
    )


def recipe_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return recipe_items(load(spark, data_dir))


def _top_listed(t: DeliveryTables, col: str, name_col: str, count_col: str) -> DataFrame:
    """Most listed topping in ``col``. Lines first collapse to one row per distinct list text
    with its line count (combined map-side), so the list parsing runs once per text."""
    per_text = counted(t.lines, [col], "_lines")
    ids = per_text.select(F.explode(id_list(col)).alias("topping_id"), "_lines")
    counts = ids.groupBy("topping_id").agg(F.sum("_lines").cast("long").alias(count_col))
    named = counts.join(t.toppings, "topping_id").select(F.col("topping_name").alias(name_col), count_col)
    return top_k(named, [F.desc(count_col), F.lower(name_col), F.col(name_col)], 1)


def top_extra(t: DeliveryTables) -> DataFrame:
    """The topping most often added, every line counted; ties to the first name, case-blind."""
    return _top_listed(t, "extras", "most_common_extra", "added_times")


def top_extra_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_extra(load(spark, data_dir))


def top_exclusion(t: DeliveryTables) -> DataFrame:
    """The topping most often excluded, every line counted."""
    return _top_listed(t, "exclusions", "most_common_exclusion", "exclusion_times")


def top_exclusion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_exclusion(load(spark, data_dir))


def parse_choices(lines: DataFrame) -> DataFrame:
    """Per line: exclusion and extra id lists (never NULL) and the count of unreadable tokens."""
    parsed = lines.select(
        "order_id", "pizza_id", parsed_list("exclusions").alias("_out"), parsed_list("extras").alias("_in")
    )
    return parsed.select(
        "order_id",
        "pizza_id",
        ids_of(F.col("_out")).alias("exclusion_ids"),
        ids_of(F.col("_in")).alias("extra_ids"),
        (bad_tokens_of(F.col("_out")) + bad_tokens_of(F.col("_in"))).cast("int").alias("bad_tokens"),
    )


def parse_choices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store parsed lines as ``delivery_parsed_lines``; lines with unreadable tokens go to the
    ``row_status=needs_review`` folder of the same table, written in the same pass."""
    parsed = parse_choices(load(spark, data_dir).lines)
    review = F.when(F.col("bad_tokens") > 0, F.lit("needs_review"))
    valid, rejected = replace_with_quarantine(parsed, "delivery_parsed_lines", review, data_dir)
    return valid.unionByName(rejected.drop("reason"))


def _lines_with_names(t: DeliveryTables, lines: DataFrame) -> DataFrame:
    with_recipe = _with_recipes(lines, t.recipes).withColumn("recipe_ids", id_list("toppings"))
    return with_name_map(
        with_recipe,
        t.toppings,
        "topping_id",
        "topping_name",
        ["exclusions", "extras"],
        extra_id_cols=["recipe_ids"],
    )


def _per_choice(t: DeliveryTables, lines: DataFrame, text: Column, out: str) -> DataFrame:
    """``lines`` with ``out``, a text computed once per distinct (pizza, exclusions, extras).

    The array work behind the text runs on the distinct choices, a small frame, and reaches the
    lines by an equi-join on the choice (NULL matching NULL); Spark broadcasts the choices when
    their measured size allows and otherwise shuffles, splitting hot choices adaptively.
    """
    choices = lines.select("pizza_id", "exclusions", "extras").distinct()
    named = _lines_with_names(t, choices)
    texts = named.select(
        F.col("pizza_id").alias("_pizza"),
        F.col("exclusions").alias("_excl"),
        F.col("extras").alias("_extra"),
        text.alias(out),
    )
    same = (
        (F.col("pizza_id") == F.col("_pizza"))
        & F.col("exclusions").eqNullSafe(F.col("_excl"))
        & F.col("extras").eqNullSafe(F.col("_extra"))
    )
    return lines.join(texts, same, "inner").drop("_pizza", "_excl", "_extra")


def _label_text() -> Column:
    excl = names_of(id_list("exclusions"))
    extra = names_of(id_list("extras"))
    base = F.when(F.col("pizza_name") == PREMIUM_PIZZA, F.lit(PREMIUM_LABEL)).otherwise(F.lit(OTHER_LABEL))
    return F.concat_ws(
        "",
        base,
        F.when(F.size(excl) > 0, F.concat(F.lit(" - Exclude "), F.array_join(excl, ", "))),
        F.when(F.size(extra) > 0, F.concat(F.lit(" - Extra "), F.array_join(extra, ", "))),
    )


def item_label(t: DeliveryTables) -> DataFrame:
    """Per line with a recipe: 'Meat Lovers - Exclude a, b - Extra c' in list order."""
    labelled = _per_choice(t, clean_lines(t.lines), _label_text(), "detailed_order")
    return labelled.select("order_id", "detailed_order")


def item_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_label(load(spark, data_dir))


def _topping_counts() -> Column:
    recipe = known(F.col("recipe_ids"))
    return multiset_counts(recipe, id_list("exclusions"), known(id_list("extras")))


def _ingredient_text(marker: str = REPEAT_MARKER) -> Column:
    names = F.col(NAME_MAP)
    entries = F.transform(
        _topping_counts(),
        lambda e: F.struct(
            F.lower(F.element_at(names, e["id"])).alias("k"),
            F.element_at(names, e["id"]).alias("name"),
            e["n"].alias("n"),
        ),
    )
    shown = F.transform(
        F.array_sort(entries),
        lambda e: F.when(e["n"] >= 2, F.concat(e["n"].cast("string"), F.lit(marker), e["name"])).otherwise(
            e["name"]
        ),
    )
    return F.concat(F.col("pizza_name"), F.lit(": "), F.array_join(shown, ", "))


def ingredient_list(t: DeliveryTables, marker: str = REPEAT_MARKER) -> DataFrame:
    """Per line with a recipe: 'Name: 2*Bacon, BBQ Sauce, Beef', sorted by lower-cased name.

    ``marker`` joins a repeat count to its topping (``'x'`` gives ``2xBacon``).
    """
    listed = _per_choice(t, clean_lines(t.lines), _ingredient_text(marker), "full_ingredients_list")
    return listed.select("order_id", "full_ingredients_list")


def ingredient_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingredient_list(load(spark, data_dir))


def ingredient_usage(t: DeliveryTables) -> DataFrame:
    """Units of each topping on delivered pizzas with a recipe.

    Lines are first reduced to distinct (pizza, exclusions, extras) choices with a count, so the
    array work runs once per distinct choice, not once per line.
    """
    choices = counted(delivered_lines(t), ["pizza_id", "exclusions", "extras"], "lines")
    named = _lines_with_names(t, choices)
    per_topping = named.select(F.col("lines"), F.explode(_topping_counts()).alias("e")).select(
        F.col("e.id").alias("topping_id"), (F.col("e.n") * F.col("lines")).alias("units")
    )
    totals = per_topping.groupBy("topping_id").agg(F.sum("units").alias("num_of_toppings"))
    return (
        totals.join(t.toppings, "topping_id")
        .where(F.col("num_of_toppings") > 0)
        .select("topping_name", F.col("num_of_toppings").cast("long"))
    )


def ingredient_usage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingredient_usage(load(spark, data_dir))


# --- revenue -----------------------------------------------------------------------------------


def _delivered_choices(t: DeliveryTables) -> DataFrame:
    choices = counted(delivered_lines(t), ["pizza_id", "extras"], "lines")
    return _with_recipes(choices, t.recipes)


def revenue(t: DeliveryTables, formatted: bool = True) -> DataFrame:
    """Delivered revenue, 12 for the premium pizza and 10 for others, as '$ N' (or the number)."""
    total = F.coalesce(F.sum(_base_price() * F.col("lines")), F.lit(0))
    return _delivered_choices(t).agg(_dollars(total.cast("long"), formatted).alias("total_earnings"))


def revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue(load(spark, data_dir))


def _extras_revenue(t: DeliveryTables, cheese_price: int, formatted: bool = True) -> DataFrame:
    rows = with_name_map(_delivered_choices(t), t.toppings, "topping_id", "topping_name", ["extras"])
    names = names_of(id_list("extras"))
    extra = F.aggregate(
        names,
        F.lit(0),
        lambda acc, n: acc + F.when(n == CHEESE, F.lit(cheese_price)).otherwise(F.lit(EXTRA_PRICE)),
    )
    total = F.coalesce(F.sum((_base_price() + extra) * F.col("lines")), F.lit(0))
    return rows.agg(_dollars(total.cast("long"), formatted).alias("restaurant_earnings"))


def revenue_extras(t: DeliveryTables, formatted: bool = True) -> DataFrame:
    """Delivered revenue plus 1 per known extra topping, as '$ N' (or the number)."""
    return _extras_revenue(t, EXTRA_PRICE, formatted)


def revenue_extras_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_extras(load(spark, data_dir))


def revenue_premium(t: DeliveryTables, formatted: bool = True) -> DataFrame:
    """As ``revenue_extras`` but extra Cheese costs 2."""
    return _extras_revenue(t, CHEESE_EXTRA_PRICE, formatted)


def revenue_premium_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_premium(load(spark, data_dir))


def net_revenue(t: DeliveryTables, per_order: bool = False, formatted: bool = True) -> DataFrame:
    """Delivered revenue less the courier's pay per km, paid once per pizza, exactly, as '$ N.NN'.

    ``per_order=True`` pays each delivered order's distance once instead of once per pizza;
    ``formatted=False`` returns the amount as ``decimal(38,2)``.
    """
    per_order_lines = counted(t.lines, ["order_id", "pizza_id"], "lines")
    runs = typed_runs(t.runs).where(F.col("distance_dec").isNotNull()).select("order_id", "distance_dec")
    rows = _with_recipes(per_order_lines.join(runs, "order_id"), t.recipes)
    pay = F.lit(PAY_PER_KM).cast("decimal(4,2)") * F.col("distance_dec")
    if per_order:
        # The pizzas of an order share one distance; pay it on the order's first pizza row only.
        first = F.row_number().over(Window.partitionBy("order_id").orderBy("pizza_id")) == 1
        rows = rows.withColumn("_pay", F.when(first, pay).otherwise(F.lit(0)))
        line_value = _base_price().cast("decimal(20,6)") * F.col("lines") - F.col("_pay")
    else:
        line_value = (_base_price().cast("decimal(20,6)") - pay) * F.col("lines")
    total = F.coalesce(F.sum(line_value), F.lit(0).cast("decimal(38,6)"))
    return rows.agg(_dollars(F.round(total, 2).cast("decimal(38,2)"), formatted).alias("restaurant_earnings"))


def net_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return net_revenue(load(spark, data_dir))


# --- ratings and reports -----------------------------------------------------------------------


RATING_COLUMNS = ["order_id", "customer_id", "runner_id", "rating"]


def _rated_runs(t: DeliveryTables, *more: str) -> DataFrame:
    """Delivered runs that carry a rating, with the order's customer; rating not yet checked."""
    runs = typed_runs(t.runs).where(F.col("distance_dec").isNotNull() & F.col("rating").isNotNull())
    return runs.join(order_facts(t.lines), "order_id").select(*RATING_COLUMNS, *more)


def _rating_problem() -> Column:
    return F.when((F.col("rating") < 1) | (F.col("rating") > 5), F.lit("rating_out_of_range"))


def ratings_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store ``delivery_ratings`` (replaced on rerun) with out-of-range ratings quarantined in the
    same pass, and return the stored ratings read back. An order of several customers goes to the
    one with the smallest id."""
    valid, _ = replace_with_quarantine(
        _rated_runs(load(spark, data_dir)), "delivery_ratings", _rating_problem(), data_dir
    )
    return valid


def ratings_by_time(t: DeliveryTables) -> DataFrame:
    """The ratings that ``ratings_table_job`` stores, each with its order's time."""
    return _rated_runs(t, "order_time").where(_rating_problem().isNull())


def order_summary(t: DeliveryTables) -> DataFrame:
    """One row per rated delivered order with timing, speed and size.

    The rated runs are the rows of ``ratings``; they meet the per-order facts (time, customer,
    size) in one join, so the lines are aggregated once and the runs read once. An order of several
    customers is listed once, under the smallest customer id.
    """
    rated = typed_runs(t.runs).where(
        F.col("distance_dec").isNotNull() & F.col("rating").isNotNull() & _rating_problem().isNull()
    )
    rows = rated.join(order_facts(t.lines), "order_id")
    return rows.select(
        "customer_id",
        "order_id",
        "runner_id",
        "rating",
        "order_time",
        "pickup_time",
        _wait_minutes(F.col("order_time"), F.col("pickup_time")).alias("time_between_order_and_pickup"),
        F.col("duration_min").alias("delivery_duration_mins"),
        round_half_up(_speed(), 2).alias("average_speed_kmph"),
        F.col("pizzas").alias("total_num_of_pizzas"),
    )


def order_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_summary(load(spark, data_dir))


def runner_report(t: DeliveryTables) -> DataFrame:
    """One row per courier (registered or seen on a run) combining the courier measures.

    Each run meets its order's facts in one join (both one row per order), and one aggregate
    per courier yields every measure: the run-based ones over all runs, the pickup wait over
    picked-up orders with lines, the rating over rated delivered runs.
    """
    facts = order_facts(t.lines).select("order_id", "order_time", F.lit(True).alias("_has_lines"))
    runs = typed_runs(t.runs).join(facts, "order_id", "left")
    delivered = F.col("distance_dec").isNotNull()
    has_lines = F.col("_has_lines").isNotNull()
    wait = F.when(has_lines, _wait_minutes(F.col("order_time"), F.col("pickup_time")))
    rated = delivered & F.col("rating").isNotNull() & _rating_problem().isNull()
    per_runner = runs.groupBy("runner_id").agg(
        F.count(F.when(delivered, F.lit(1))).alias("orders_delivered"),
        percent(F.count("distance_dec"), F.count(F.lit(1))).alias("success_pct"),
        round_half_up(F.avg(F.when(delivered, _speed())), 2).alias("speed_km_h"),
        F.sum(wait).alias("_wait_sum"),
        F.count(wait).alias("_wait_count"),
        F.avg(F.when(rated, F.col("rating"))).alias("avg_rating"),
    )
    report = t.couriers.join(per_runner, "runner_id", "full")
    return report.select(
        "runner_id",
        "registration_date",
        F.coalesce("orders_delivered", F.lit(0)).cast("long").alias("orders_delivered"),
        "success_pct",
        trunc_div("_wait_sum", "_wait_count").alias("avg_pickup_min"),
        "speed_km_h",
        "avg_rating",
    )


def runner_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the courier report and store it as ``delivery_runner_report``."""
    return replace_table(runner_report(load(spark, data_dir)), "delivery_runner_report", data_dir)


# --- pay and audit -----------------------------------------------------------------------------


def courier_pay(runs: DataFrame) -> DataFrame:
    """Per courier and month of pickup: delivered runs, their kilometres, and the pay for these.

    A run is delivered if its distance can be read. The pay is rounded once per row, half up. Runs
    without a readable pickup time are paid in a month of NULL.
    """
    delivered = typed_runs(runs).where(F.col("distance_dec").isNotNull())
    km = F.sum("distance_dec")
    return delivered.groupBy("runner_id", F.trunc(F.col("pickup_time").cast("date"), "month").alias("pay_month")).agg(
        F.count(F.lit(1)).alias("orders_delivered"),
        km.cast("double").alias("distance_km"),
        F.round(km * F.lit(PAY_PER_KM).cast("decimal(4,2)"), 2).cast("double").alias("pay"),
    )


def courier_pay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return courier_pay(load(spark, data_dir).runs)


def order_audit(t: DeliveryTables) -> DataFrame:
    """Orders whose lines, run, courier and recipes don't fit together: a row per order and problem."""
    recipes = t.recipes.select("pizza_id", F.lit(True).alias("_known")).distinct()
    orders = (
        t.lines.join(recipes, "pizza_id", "left")
        .groupBy("order_id")
        .agg(
            F.min("order_time").alias("ordered"),
            (F.min("customer_id") != F.max("customer_id")).alias("shared"),
            F.max(F.col("_known").isNull()).alias("unknown_pizza"),
        )
    )
    couriers = t.couriers.select("runner_id", F.lit(True).alias("_known")).distinct()
    runs = (
        t.runs.join(couriers, "runner_id", "left")
        .groupBy("order_id")
        .agg(
            F.min(parse_timestamp(clean_text("pickup_time"))).alias("picked_up"),
            F.max(F.col("_known").isNull()).alias("unknown_courier"),
        )
    )
    problems = {
        "no run": F.col("unknown_courier").isNull(),
        "no lines": F.col("unknown_pizza").isNull(),
        "unknown courier": F.col("unknown_courier"),
        "unknown pizza": F.col("unknown_pizza"),
        "several customers": F.col("shared"),
        "early pickup": F.col("picked_up") < F.col("ordered"),
    }
    found = F.array_compact(F.array(*(F.when(wrong, problem) for problem, wrong in problems.items())))
    return orders.join(runs, "order_id", "full").select("order_id", F.explode(found).alias("problem"))


def order_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_audit(load(spark, data_dir))


# --- DuckDB statements of the same results ---------------------------------------------------
# Written independently of the plans above, over the raw tables registered under their names.


def _sql_missing(col: str) -> str:
    return f"({col} IS NULL OR lower(trim({col})) IN ('', 'null'))"


_SQL_IS_ID = "regexp_matches(t, '^[0-9]+$') AND TRY_CAST(t AS INTEGER) IS NOT NULL"


def _sql_ids(col: str) -> str:
    return (
        f"CASE WHEN {_sql_missing(col)} THEN []::INTEGER[] ELSE list_transform(list_filter("
        f"list_transform(string_split({col}, ','), lambda t: trim(t)), "
        f"lambda t: {_SQL_IS_ID}), lambda t: CAST(t AS INTEGER)) END"
    )


_SQL_BASE = rf"""
WITH lines AS (
  SELECT order_id, customer_id, pizza_id,
    CASE WHEN {_sql_missing("exclusions")} THEN NULL ELSE exclusions END AS exclusions,
    CASE WHEN {_sql_missing("extras")} THEN NULL ELSE extras END AS extras,
    order_time
  FROM pizza_order_lines
), runs AS (
  SELECT order_id, runner_id,
    CASE WHEN regexp_matches(trim(pickup_time), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
         THEN TRY_CAST(trim(pickup_time) AS TIMESTAMP) END AS pickup_time,
    TRY_CAST(NULLIF(regexp_extract(trim(distance), '^([0-9]+(\.[0-9]+)?)', 1), '') AS DECIMAL(20,6)) AS distance_dec,
    TRY_CAST(NULLIF(regexp_extract(trim(duration), '^([0-9]+)', 1), '') AS INTEGER) AS duration_min,
    CASE WHEN {_sql_missing("cancellation")} THEN NULL ELSE trim(cancellation) END AS cancellation,
    rating
  FROM courier_runs
), delivered AS (
  SELECT * FROM lines WHERE order_id IN (SELECT order_id FROM runs WHERE distance_dec IS NOT NULL)
), orders AS (
  SELECT order_id, MIN(order_time) AS order_time, MIN(customer_id) AS customer_id, COUNT(*) AS pizzas
  FROM pizza_order_lines GROUP BY order_id
), waits AS (
  SELECT o.order_id, r.runner_id, o.pizzas, r.duration_min,
         (epoch_us(r.pickup_time) - epoch_us(o.order_time)) // 60000000 AS wait
  FROM orders o LEFT JOIN runs r ON o.order_id = r.order_id
), rated AS (
  SELECT r.order_id, o.customer_id, r.runner_id, r.rating
  FROM runs r JOIN orders o ON r.order_id = o.order_id
  WHERE r.distance_dec IS NOT NULL AND r.rating BETWEEN 1 AND 5
), numbered AS (
  SELECT row_number() OVER () AS line_no, l.*, p.pizza_name, p.toppings
  FROM lines l JOIN pizza_recipes p ON l.pizza_id = p.pizza_id
), recipe_units AS (
  SELECT DISTINCT n.line_no, u.id AS topping_id
  FROM numbered n, unnest({_sql_ids("n.toppings")}) AS u(id)
  WHERE u.id IN (SELECT topping_id FROM pizza_toppings)
    AND NOT list_contains({_sql_ids("n.exclusions")}, u.id)
), extra_units AS (
  SELECT n.line_no, u.id AS topping_id
  FROM numbered n, unnest({_sql_ids("n.extras")}) AS u(id)
  WHERE u.id IN (SELECT topping_id FROM pizza_toppings)
), units AS (
  SELECT line_no, topping_id, COUNT(*) AS n FROM (
    SELECT * FROM recipe_units UNION ALL SELECT * FROM extra_units
  ) GROUP BY line_no, topping_id
)
"""

CLEAN_LINES_SQL = _SQL_BASE + "SELECT * FROM lines"

CLEAN_RUNS_SQL = _SQL_BASE + """
SELECT order_id, runner_id, pickup_time, CAST(distance_dec AS DOUBLE) AS distance_km,
       duration_min, cancellation FROM runs
"""

SCAN_SQL = "SELECT runner_id, registration_date FROM couriers"

ITEM_COUNT_SQL = "SELECT COUNT(pizza_id) AS num_of_pizza_ordered FROM pizza_order_lines"

ORDER_COUNT_SQL = "SELECT COUNT(DISTINCT order_id) AS unique_customer_orders FROM pizza_order_lines"

ORDERS_BY_RUNNER_SQL = _SQL_BASE + """
SELECT runner_id, COUNT(DISTINCT order_id) AS num_of_orders_delivered
FROM runs WHERE distance_dec IS NOT NULL GROUP BY runner_id
"""

ITEMS_BY_TYPE_SQL = _SQL_BASE + "SELECT pizza_id, COUNT(*) AS num_of_pizzas FROM delivered GROUP BY pizza_id"

CUSTOMER_MIX_SQL = """
SELECT l.customer_id, p.pizza_name, COUNT(*) AS num_of_pizzas
FROM pizza_order_lines l JOIN pizza_recipes p ON l.pizza_id = p.pizza_id
GROUP BY l.customer_id, l.pizza_id, p.pizza_name
"""

LARGEST_ORDER_SQL = """
SELECT order_id, COUNT(*) AS maximum_num_of_pizzas FROM pizza_order_lines
GROUP BY order_id ORDER BY maximum_num_of_pizzas DESC, order_id LIMIT 1
"""

CHANGE_SPLIT_SQL = _SQL_BASE + """
SELECT customer_id,
       CASE WHEN exclusions IS NOT NULL OR extras IS NOT NULL THEN 'change' ELSE 'no_change' END AS pizzas_with,
       COUNT(*) AS num_of_pizzas
FROM delivered GROUP BY 1, 2
"""

BOTH_CHANGES_SQL = _SQL_BASE + """
SELECT COUNT(*) FILTER (WHERE exclusions IS NOT NULL AND extras IS NOT NULL)
       AS pizzas_delivered_with_exclusions_and_extras
FROM delivered
"""

HOURLY_VOLUME_SQL = """
SELECT CAST(hour(order_time) AS INTEGER) AS hour_of_day, COUNT(*) AS num_of_pizzas
FROM pizza_order_lines GROUP BY 1
"""

WEEKDAY_VOLUME_SQL = """
SELECT dayname(order_time) AS day_of_week, COUNT(DISTINCT order_id) AS num_of_orders
FROM pizza_order_lines GROUP BY 1
"""

WEEKLY_SIGNUPS_SQL = """
SELECT CAST(floor((day(registration_date) + 1) / 7) + 1 AS INTEGER) AS week_number,
       COUNT(*) AS runners_registered
FROM couriers GROUP BY 1
"""

PICKUP_WAIT_SQL = _SQL_BASE + """
SELECT runner_id, CAST(SUM(wait) // COUNT(*) AS BIGINT) AS avg_pickup_time
FROM waits WHERE wait IS NOT NULL GROUP BY runner_id
"""

PREP_BY_SIZE_SQL = _SQL_BASE + """
SELECT pizzas AS pizzas_ordered,
       CAST(CASE WHEN COUNT(wait) > 0 THEN SUM(wait) // COUNT(wait) END AS BIGINT) AS avg_time_to_prepare_pizza
FROM waits GROUP BY pizzas
"""

CUSTOMER_DISTANCE_SQL = _SQL_BASE + """
, per_customer AS (
  SELECT l.customer_id, CAST(SUM(r.distance_dec) * 1000000 AS HUGEINT) AS num,
         CAST(COUNT(*) AS HUGEINT) * 1000000 AS den
  FROM pizza_order_lines l JOIN runs r ON l.order_id = r.order_id
  WHERE r.distance_dec IS NOT NULL GROUP BY l.customer_id
)
SELECT customer_id, CAST((200 * num + den) // (2 * den) AS DOUBLE) / 100 AS avg_distance_travelled
FROM per_customer
"""

TIME_RANGE_SQL = _SQL_BASE + """
SELECT CAST(MAX(total) - MIN(total) AS BIGINT) AS delivery_time_range
FROM (
  SELECT (epoch_us(r.pickup_time) - epoch_us(l.order_time)) // 60000000 + r.duration_min AS total
  FROM lines l JOIN runs r ON l.order_id = r.order_id
)
"""

RUNNER_SPEED_SQL = _SQL_BASE + """
SELECT runner_id, COUNT(*) AS num_of_orders,
       CAST(round(CAST(avg(CASE WHEN duration_min > 0
            THEN CAST(distance_dec AS DOUBLE) / (duration_min / 60.0) END) AS DECIMAL(38,9)), 2) AS DOUBLE)
         AS runner_speed_km_h
FROM runs WHERE distance_dec IS NOT NULL GROUP BY runner_id
"""

SUCCESS_RATE_SQL = _SQL_BASE + """
SELECT runner_id, CAST(COUNT(distance_dec) AS DOUBLE) / COUNT(*) * 100 AS percentage_of_successful_delivery
FROM runs GROUP BY runner_id
"""

RECIPE_ITEMS_SQL = f"""
SELECT r.pizza_name, t.topping_name AS standard_ingredients
FROM pizza_recipes r, unnest({_sql_ids("r.toppings")}) AS u(id)
JOIN pizza_toppings t ON t.topping_id = u.id
"""

TOP_EXTRA_SQL = f"""
SELECT t.topping_name AS most_common_extra, COUNT(*) AS added_times
FROM pizza_order_lines l, unnest({_sql_ids("l.extras")}) AS u(id)
JOIN pizza_toppings t ON t.topping_id = u.id
GROUP BY t.topping_name ORDER BY added_times DESC, lower(t.topping_name), t.topping_name LIMIT 1
"""

TOP_EXCLUSION_SQL = f"""
SELECT t.topping_name AS most_common_exclusion, COUNT(*) AS exclusion_times
FROM pizza_order_lines l, unnest({_sql_ids("l.exclusions")}) AS u(id)
JOIN pizza_toppings t ON t.topping_id = u.id
GROUP BY t.topping_name ORDER BY exclusion_times DESC, lower(t.topping_name), t.topping_name LIMIT 1
"""

PARSE_CHOICES_SQL = f"""
SELECT order_id, pizza_id, {_sql_ids("exclusions")} AS exclusion_ids, {_sql_ids("extras")} AS extra_ids,
  CAST(
    (CASE WHEN {_sql_missing("exclusions")} THEN 0 ELSE len(list_filter(
       list_transform(string_split(exclusions, ','), lambda t: trim(t)),
       lambda t: t <> '' AND NOT ({_SQL_IS_ID}))) END) +
    (CASE WHEN {_sql_missing("extras")} THEN 0 ELSE len(list_filter(
       list_transform(string_split(extras, ','), lambda t: trim(t)),
       lambda t: t <> '' AND NOT ({_SQL_IS_ID}))) END) AS INTEGER) AS bad_tokens
FROM pizza_order_lines
"""

ITEM_LABEL_SQL = _SQL_BASE + """
, excl AS (
  SELECT n.line_no, string_agg(t.topping_name, ', ' ORDER BY u.pos) AS names
  FROM numbered n, unnest(""" + _sql_ids("n.exclusions") + """) WITH ORDINALITY AS u(id, pos)
  JOIN pizza_toppings t ON t.topping_id = u.id GROUP BY n.line_no
), extr AS (
  SELECT n.line_no, string_agg(t.topping_name, ', ' ORDER BY u.pos) AS names
  FROM numbered n, unnest(""" + _sql_ids("n.extras") + """) WITH ORDINALITY AS u(id, pos)
  JOIN pizza_toppings t ON t.topping_id = u.id GROUP BY n.line_no
)
SELECT n.order_id,
  (CASE WHEN n.pizza_name = 'Meatlovers' THEN 'Meat Lovers' ELSE 'Vegetarian' END)
  || COALESCE(' - Exclude ' || e.names, '') || COALESCE(' - Extra ' || x.names, '') AS detailed_order
FROM numbered n LEFT JOIN excl e ON n.line_no = e.line_no LEFT JOIN extr x ON n.line_no = x.line_no
"""

INGREDIENT_LIST_SQL = _SQL_BASE + """
, txt AS (
  SELECT u.line_no, string_agg(CASE WHEN u.n >= 2 THEN u.n || '*' || t.topping_name ELSE t.topping_name END,
                               ', ' ORDER BY lower(t.topping_name), t.topping_name) AS items
  FROM units u JOIN pizza_toppings t ON u.topping_id = t.topping_id GROUP BY u.line_no
)
SELECT n.order_id, n.pizza_name || ': ' || COALESCE(x.items, '') AS full_ingredients_list
FROM numbered n LEFT JOIN txt x ON n.line_no = x.line_no
"""

INGREDIENT_USAGE_SQL = _SQL_BASE + """
SELECT t.topping_name, CAST(SUM(u.n) AS BIGINT) AS num_of_toppings
FROM units u JOIN numbered n ON u.line_no = n.line_no
JOIN pizza_toppings t ON u.topping_id = t.topping_id
WHERE n.order_id IN (SELECT order_id FROM runs WHERE distance_dec IS NOT NULL)
GROUP BY t.topping_name HAVING SUM(u.n) > 0
"""

REVENUE_SQL = _SQL_BASE + """
SELECT '$ ' || CAST(COALESCE(SUM(CASE WHEN p.pizza_name = 'Meatlovers' THEN 12 ELSE 10 END), 0) AS BIGINT)
  AS total_earnings
FROM delivered d JOIN pizza_recipes p ON d.pizza_id = p.pizza_id
"""

_SQL_EXTRA_REVENUE = _SQL_BASE + """
, extra_cost AS (
  SELECT n.line_no, SUM(CASE WHEN t.topping_name = 'Cheese' THEN {cheese} ELSE 1 END) AS cost
  FROM numbered n, unnest(""" + _sql_ids("n.extras") + """) AS u(id)
  JOIN pizza_toppings t ON t.topping_id = u.id GROUP BY n.line_no
)
SELECT '$ ' || CAST(COALESCE(SUM(CASE WHEN n.pizza_name = 'Meatlovers' THEN 12 ELSE 10 END
                             + COALESCE(c.cost, 0)), 0) AS BIGINT) AS restaurant_earnings
FROM numbered n LEFT JOIN extra_cost c ON n.line_no = c.line_no
WHERE n.order_id IN (SELECT order_id FROM runs WHERE distance_dec IS NOT NULL)
"""

REVENUE_EXTRAS_SQL = _SQL_EXTRA_REVENUE.replace("{cheese}", "1")

REVENUE_PREMIUM_SQL = _SQL_EXTRA_REVENUE.replace("{cheese}", "2")

NET_REVENUE_SQL = _SQL_BASE + """
SELECT '$ ' || CAST(ROUND(COALESCE(SUM(
         CAST(CASE WHEN p.pizza_name = 'Meatlovers' THEN 12 ELSE 10 END AS DECIMAL(20,6))
         - CAST(0.30 AS DECIMAL(4,2)) * r.distance_dec), 0), 2) AS DECIMAL(38,2)) AS restaurant_earnings
FROM pizza_order_lines l JOIN runs r ON l.order_id = r.order_id
JOIN pizza_recipes p ON l.pizza_id = p.pizza_id
WHERE r.distance_dec IS NOT NULL
"""

RATINGS_TABLE_SQL = _SQL_BASE + "SELECT order_id, customer_id, runner_id, rating FROM rated"

ORDER_SUMMARY_SQL = _SQL_BASE + """
SELECT q.customer_id, q.order_id, q.runner_id, q.rating, o.order_time, r.pickup_time,
  (epoch_us(r.pickup_time) - epoch_us(o.order_time)) // 60000000 AS time_between_order_and_pickup,
  r.duration_min AS delivery_duration_mins,
  CAST(round(CAST(CASE WHEN r.duration_min > 0
       THEN CAST(r.distance_dec AS DOUBLE) / (r.duration_min / 60.0) END AS DECIMAL(38,9)), 2) AS DOUBLE)
    AS average_speed_kmph,
  o.pizzas AS total_num_of_pizzas
FROM rated q JOIN orders o ON q.order_id = o.order_id JOIN runs r ON q.order_id = r.order_id
"""

RUNNER_REPORT_SQL = _SQL_BASE + """
, ids AS (SELECT runner_id FROM couriers UNION SELECT runner_id FROM courier_runs)
SELECT i.runner_id, c.registration_date,
  (SELECT COUNT(DISTINCT order_id) FROM runs r WHERE r.runner_id = i.runner_id
     AND r.distance_dec IS NOT NULL) AS orders_delivered,
  (SELECT CAST(COUNT(distance_dec) AS DOUBLE) / COUNT(*) * 100 FROM runs r
     WHERE r.runner_id = i.runner_id HAVING COUNT(*) > 0) AS success_pct,
  (SELECT CAST(SUM(wait) // COUNT(*) AS BIGINT) FROM waits w
     WHERE w.runner_id = i.runner_id AND wait IS NOT NULL HAVING COUNT(*) > 0) AS avg_pickup_min,
  (SELECT CAST(round(CAST(avg(CASE WHEN duration_min > 0
       THEN CAST(distance_dec AS DOUBLE) / (duration_min / 60.0) END) AS DECIMAL(38,9)), 2) AS DOUBLE)
     FROM runs r WHERE r.runner_id = i.runner_id AND r.distance_dec IS NOT NULL) AS speed_km_h,
  (SELECT avg(rating) FROM rated q WHERE q.runner_id = i.runner_id) AS avg_rating
FROM ids i LEFT JOIN couriers c ON i.runner_id = c.runner_id
"""


COURIER_PAY_SQL = _SQL_BASE + """
SELECT runner_id, CAST(date_trunc('month', pickup_time) AS DATE) AS pay_month, COUNT(*) AS orders_delivered,
       CAST(SUM(distance_dec) AS DOUBLE) AS distance_km,
       CAST(round(SUM(distance_dec) * CAST(0.30 AS DECIMAL(4,2)), 2) AS DOUBLE) AS pay
FROM runs WHERE distance_dec IS NOT NULL GROUP BY 1, 2
"""

ORDER_AUDIT_SQL = _SQL_BASE + """,
firsts AS (SELECT order_id, MIN(order_time) AS ordered FROM pizza_order_lines GROUP BY 1)
SELECT order_id, 'no run' AS problem FROM firsts WHERE order_id NOT IN (SELECT order_id FROM courier_runs)
UNION SELECT order_id, 'no lines' FROM courier_runs WHERE order_id NOT IN (SELECT order_id FROM firsts)
UNION SELECT order_id, 'unknown courier' FROM courier_runs WHERE runner_id NOT IN (SELECT runner_id FROM couriers)
UNION SELECT order_id, 'unknown pizza' FROM pizza_order_lines WHERE pizza_id NOT IN (SELECT pizza_id FROM pizza_recipes)
UNION SELECT order_id, 'several customers' FROM pizza_order_lines GROUP BY order_id HAVING COUNT(DISTINCT customer_id) > 1
UNION SELECT r.order_id, 'early pickup' FROM runs r JOIN firsts f ON r.order_id = f.order_id WHERE r.pickup_time < f.ordered
"""


def peak_load(runs: DataFrame) -> DataFrame:
    """The most deliveries under way at one moment of each hour, and the couriers out in that hour.

    A run is under way from its pickup for as long as it took; one that ends when another starts doesn't
    overlap it. Runs without a readable distance, pickup time or duration are left out. Each run counts
    in every hour that it touches, so the hours are worked out apart from each other.
    """
    epoch = F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz")
    start = F.timestamp_diff("SECOND", epoch, F.col("pickup_time"))
    timed = typed_runs(runs).where(F.col("distance_dec").isNotNull() & F.col("pickup_time").isNotNull() & (F.col("duration_min") > 0))
    timed = timed.select("runner_id", start.alias("start"), (start + F.col("duration_min").cast("long") * 60).alias("end"))
    hours = F.sequence(F.floor(F.col("start") / 3600), F.floor((F.col("end") - 1) / 3600))
    hourly = timed.select("*", F.explode(hours).alias("hour"))
    couriers = hourly.groupBy("hour").agg(F.count_distinct("runner_id").alias("couriers"))
    changes = F.array(
        F.struct(F.greatest("start", F.col("hour") * 3600).alias("at"), F.lit(1).alias("runs")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("runs")),
    )
    moments = hourly.select("hour", F.inline(changes)).groupBy("hour", "at").agg(F.sum("runs").alias("runs"))
    under_way = F.sum("runs").over(Window.partitionBy("hour").orderBy("at"))
    peaks = moments.withColumn("under_way", under_way).groupBy("hour").agg(F.max("under_way").alias("peak_runs"))
    return peaks.join(couriers, "hour").select(F.timestamp_add("HOUR", F.col("hour").cast("int"), epoch).alias("hour_start"), "peak_runs", "couriers")


def peak_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_load(load(spark, data_dir).runs)


PEAK_LOAD_SQL = """
WITH r AS (SELECT runner_id, try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') AS s,
                  TRY_CAST(regexp_extract(trim(duration), '^[0-9]+') AS INTEGER) AS minutes
           FROM courier_runs WHERE regexp_matches(trim(distance), '^[0-9]')),
t AS (SELECT runner_id, s, s + to_minutes(minutes) AS e FROM r WHERE s IS NOT NULL AND minutes > 0),
h AS (SELECT runner_id, GREATEST(s, h) AS s, e, h FROM t,
      LATERAL unnest(generate_series(date_trunc('hour', s), e - INTERVAL 1 SECOND, INTERVAL 1 HOUR)) AS g(h)),
p AS (SELECT a.h, a.s, COUNT(*) AS n FROM (SELECT DISTINCT h, s FROM h) a JOIN h b ON a.h = b.h AND b.s <= a.s AND a.s < b.e GROUP BY 1, 2)
SELECT h AS hour_start, CAST(MAX(n) AS BIGINT) AS peak_runs, (SELECT COUNT(DISTINCT runner_id) FROM h WHERE h.h = p.h) AS couriers
FROM p GROUP BY h
"""
