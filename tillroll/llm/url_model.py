"""Accept or reject URLs: by rules where one fits, otherwise by how their characters run.

Two character models are learned from the URLs that the rules decide, one from the accepted and
one from the rejected. Each predicts a character from up to four before it, smoothed with what
fewer characters predict. An undecided URL is judged by the difference of its log-likelihoods
under the two, divided by its length. The threshold is calibrated on decided URLs that the models
have not seen.

The models keep every character sequence that they have seen. What they say is worked out once for each
distinct sequence of the URLs to judge, and joined to these; Spark broadcasts only tables of a checked size.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.llm.frames import if_small
from tillroll.sources import checkpoint_root, table_path

CONTEXT = 4
PRIOR = 2.0
CALIBRATION_FOLDS = 5
BINS_PER_UNIT = 200
MOST_BINS = 4000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    """Decides the URLs of a host and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


RULES = [
    UrlRule("org", "/", "allow"),
    UrlRule("example.org", "/es/", "block"),
    UrlRule("example.org", "/en/1", "block"),
    UrlRule("com", "/fr/", "allow"),
    UrlRule("com", "/de/", "block"),
]


def url_parts(url: Column) -> tuple[Column, Column, Column]:
    """Host (A-Z lower-cased) and path of a URL, and what follows them; all empty for null or text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)(.*)$"
    url = F.coalesce(url, F.lit(""))
    host, path, rest = (F.regexp_extract(url, pattern, i) for i in (1, 2, 3))
    return F.translate(host, UPPER, LOWER), path, rest


def with_rule(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``rule`` (host and path of the longest rule that fits, else null) and its ``ruled`` verdict."""
    host, path = F.col("host"), F.col("path")
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        rule = F.when(fits, r.host + r.path).otherwise(rule)
        verdict = F.when(fits, r.verdict).otherwise(verdict)
    return pages.withColumns({"rule": rule, "ruled": verdict})


def _positions(urls: DataFrame, *columns: str) -> DataFrame:
    """A row per character of ``shown`` with ``seen``: it and the ``CONTEXT`` characters before it."""
    padded = F.concat(F.lit("^" * CONTEXT), F.col("shown"))
    every = F.when(F.length("shown") > 0, F.sequence(F.lit(1), F.length("shown")))
    seen = F.transform(every, lambda i: F.substring(padded, i, F.lit(CONTEXT + 1)))
    return urls.select(*columns, F.explode(seen).alias("seen"))


def learn(decided: DataFrame) -> list[DataFrame]:
    """What each character sequence says, one table per length: ``seen``, ``ratio``.

    ``decided`` has ``shown`` and ``ruled``. ``ratio`` is the log-likelihood of the last character
    after the others among accepted URLs, less that among rejected ones.
    """
    accepted = F.col("ruled") == "allow"
    counts = (
        _positions(decided, "ruled")
        .groupBy("seen")
        .agg(F.count_if(accepted).alias("allow"), F.count_if(~accepted).alias("block"))
    ).checkpoint()
    total = counts.agg(F.sum("allow"), F.sum("block"), F.count_distinct(F.right("seen", F.lit(1)))).first()
    sizes, letters = {"allow": total[0] or 0, "block": total[1] or 0}, total[2] + 1
    tables: list[DataFrame] = []
    shorter = None
    for k in range(1, CONTEXT + 2):
        grams = counts.groupBy(F.right("seen", F.lit(k)).alias("seen")).agg(
            *(F.sum(y).alias(y) for y in sizes)
        )
        if shorter is None:
            p = {y: (F.col(y) + 1) / F.lit(float(n + letters)) for y, n in sizes.items()}
        else:
            context = Window.partitionBy(F.left("seen", F.lit(k - 1)))
            grams = grams.withColumns({f"all_{y}": F.sum(y).over(context) for y in sizes})
            grams = grams.withColumn("rest", F.right("seen", F.lit(k - 1))).join(shorter, "rest")
            p = {y: (F.col(y) + PRIOR * F.col(f"less_{y}")) / (F.col(f"all_{y}") + PRIOR) for y in sizes}
        grams = grams.select("seen", *(v.alias(f"p_{y}") for y, v in p.items()))
        shorter = grams.select(F.col("seen").alias("rest"), *(F.col(f"p_{y}").alias(f"less_{y}") for y in sizes))
        tables.append(grams.select("seen", F.log(F.col("p_allow") / F.col("p_block")).alias("ratio")))
    return tables


def score(urls: DataFrame, tables: list[DataFrame], *columns: str) -> DataFrame:
    """``columns`` of each URL and its ``score``, the mean ratio of its characters (null if it has none).

    A character counts by the longest sequence ending in it that the models know; one that they
    don't know at all counts 0.
    """
    urls = urls.withColumn("row", F.monotonically_increasing_id())
    rows = _positions(urls.withColumn("shown", F.when(F.length("shown") > 0, F.col("shown")).otherwise("^")), "row", "shown", *columns)
    grams, ratios = rows.select("seen").distinct(), []
    for k, table in enumerate(tables, start=1):
        known = table.select(F.col("seen").alias(f"seen_{k}"), F.col("ratio").alias(f"ratio_{k}"))
        grams = grams.join(known, F.right("seen", F.lit(k)) == F.col(f"seen_{k}"), "left")
        ratios.insert(0, F.col(f"ratio_{k}"))
    judged = grams.select("seen", F.coalesce(*ratios, F.lit(0.0)).alias("ratio")).checkpoint()
    return rows.join(if_small(judged), "seen").groupBy("row", "shown", *columns).agg(F.avg("ratio").alias("score")).drop("row", "shown")


def threshold(scored: DataFrame) -> float:
    """The score that best separates decided URLs, both verdicts weighing the same; 0 without both.

    It lies in the middle of the gap between the scores on its two sides.
    """
    place = F.floor(F.col("score") * BINS_PER_UNIT)
    place = F.greatest(F.lit(-MOST_BINS), F.least(F.lit(MOST_BINS), place))
    accepted = F.col("ruled") == "allow"
    bins = scored.groupBy(place.alias("bin")).agg(F.count_if(accepted).alias("allow"), F.count_if(~accepted).alias("block"))
    below, every = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    right = F.coalesce(F.sum("block").over(below), F.lit(0)) / F.sum("block").over(every) + 1 - F.coalesce(
        F.sum("allow").over(below), F.lit(0)
    ) / F.sum("allow").over(every)
    gap = F.coalesce(F.lag("bin").over(Window.orderBy("bin")) + 1, F.col("bin"))
    both = (F.sum("block").over(every) > 0) & (F.sum("allow").over(every) > 0)
    rated = bins.withColumns({"limit": (F.col("bin") + gap) / 2, "right": F.when(both, right)})
    best = rated.where("right is not null").orderBy(F.desc("right"), F.abs("limit")).first()
    return best["limit"] / BINS_PER_UNIT if best else 0.0


def judge_urls(pages: DataFrame, url: str, keep: Sequence[str], rules: Sequence[UrlRule] = tuple(RULES)) -> DataFrame:
    """The columns ``keep`` of each page with ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    ``verdict`` is ``allow`` or ``block``: that of the longest rule that fits, else that of the
    character models. A URL without host and path that no rule decides is blocked.
    """
    host, path, rest = url_parts(F.col(url))
    carried = [f"kept_{i}" for i in range(len(keep))]
    urls = with_rule(
        pages.select(*(F.col(c).alias(n) for c, n in zip(keep, carried, strict=True)), host.alias("host"), path.alias("path"), rest.alias("rest")),
        rules,
    ).withColumn("shown", F.concat("host", "path", "rest"))
    decided = urls.where(F.col("ruled").isNotNull())
    held_out = F.crc32(F.col("shown").cast("binary")) % CALIBRATION_FOLDS == 0
    tables = learn(decided.where(~held_out))
    limit = threshold(score(decided.where(held_out), tables, "ruled"))
    scored = score(urls, tables, *carried, "host", "path", "rule", "ruled")
    by_model = F.when((F.concat("host", "path") != "") & (F.col("score") >= limit), "allow").otherwise("block")
    return scored.select(
        *(F.col(n).alias(c) for c, n in zip(keep, carried, strict=True)),
        "host",
        "path",
        "rule",
        F.coalesce("ruled", by_model).alias("verdict"),
        "score",
    )


def urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on the URL of every page."""
    checkpoint_root(spark)
    return judge_urls(spark.read.parquet(table_path(data_dir, "pages")), "url", ["page_id"])
