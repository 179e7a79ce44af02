"""Link documents that share most of their word shingles: an exact join in the metric space of sets.

Jaccard distance obeys the triangle inequality, so the join can be cut into regions around pivots.
Pivots only tell documents apart that have something in common, though: texts drawn at random are
all at distance 1 from each other. The join therefore comes to the pivots in steps, none of which
can lose a link. ``d`` is the largest distance of a link, 0.2.

1. Equal sets are one item from here on, however many documents hold them.
2. A set with more than ``d`` of its shingles in no other set has no partner. This is counted on a
   fixed part of the space of shingles, and leaves few of the documents.
3. Of what is left, linked sets share one of their rarest shingles. Sets that do, directly or
   through others, form a region.
4. A large region is divided among pivots. A set goes to the cell of its nearest pivot and to
   those of all others that are at most ``2 d`` farther, which is where a partner can be. Cells
   that are still large are divided again.
5. Where pivots don't separate a region, because its sets are all alike, most of the sets link to a
   few of them. That connects these sets, so only the others still have to be compared, with each
   other and with the connected ones. This is done in pairs of blocks.
6. Each region is joined in one task, which compares only sets that share a shingle.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.window import Window

from tillroll.llm.components import components
from tillroll.llm.frames import map_texts, unused_prefix
from tillroll.llm.words import mix, shingle_sets, text_chunks
from tillroll.sources import checkpoint_root, table_path

PERCENT = 80
SAMPLED_SPACE = 0.36
REGION_SETS = 500
PIVOTS = 8
DIVISIONS = 5
DRAWS = 4
BROADCAST_ROWS = 1_000_000

SPREAD = "n - ceil({0} * n / 100D)".format(PERCENT)


def _set_key(shingles: np.ndarray) -> int:
    """One number for a whole set."""
    return int(mix(np.array([mix(shingles ^ np.uint64(len(shingles))).sum(dtype=np.uint64)]))[0].view(np.int64))


def _if_small(df: DataFrame) -> DataFrame:
    """``df``, marked for broadcast if it has at most ``BROADCAST_ROWS`` rows of a few numbers."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _describe(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Size and key of every document's shingle set, and a key of the row itself."""

    def described(texts: pa.Array) -> list[pa.Array]:
        found = [(len(s), _set_key(s)) for chunk in text_chunks(texts, lower=True) for s in shingle_sets(chunk)]
        return [pa.array([n for n, _ in found], pa.int64()), pa.array([key for _, key in found], pa.int64())]

    rows = docs.select(
        F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"), F.xxhash64(doc_id, text).alias("row")
    )
    return map_texts(rows, "text", ["doc_id", "row"], pa.schema([("n", pa.int64()), ("key", pa.int64())]), described)


def _sampled_shingles(docs: DataFrame, text: str) -> DataFrame:
    """``key, n, shingle`` for the shingles of every set that lie in the sampled part of the space."""
    schema = pa.schema([("key", pa.int64()), ("n", pa.int64()), ("shingle", pa.int64())])
    limit = np.uint64(int(SAMPLED_SPACE * 2**64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = set()
            for chunk in text_chunks(batch.column(0), lower=True):
                keys, sizes, parts = [], [], []
                for s in shingle_sets(chunk):
                    if len(s) and (key := _set_key(s)) not in seen:
                        seen.add(key)
                        keys.append(key)
                        sizes.append(len(s))
                        parts.append(s[: np.searchsorted(s, limit)])
                counts = [len(p) for p in parts]
                # The low bits only tell apart what the high ones already do.
                shingles = np.concatenate([np.zeros(0, np.uint64), *parts]) >> np.uint64(12)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(np.array(keys, np.int64), counts)),
                        pa.array(np.repeat(np.array(sizes, np.int64), counts)),
                        pa.array(shingles.view(np.int64)),
                    ],
                    schema=schema,
                )

    return docs.select(F.col(f"`{text}`").alias("text")).mapInArrow(run, from_arrow_schema(schema))


def _without_partner(docs: DataFrame, text: str) -> DataFrame:
    """Keys of sets with too many shingles that no other set has."""
    alone = (
        _sampled_shingles(docs, text)
        .groupBy("shingle")
        .agg(F.min("key").alias("key"), F.max("key").alias("other"), F.min("n").alias("n"))
        .where("key = other")
    )
    return alone.groupBy("key", "n").count().where(f"count > {SPREAD}").select("key")


def _sets(docs: DataFrame, doc_id: str, text: str, rows: DataFrame) -> DataFrame:
    """``key, n, shingles`` of the documents in ``rows``, each set once."""

    def shingled(texts: pa.Array) -> list[pa.Array]:
        sets = [s for chunk in text_chunks(texts, lower=True) for s in shingle_sets(chunk)]
        return [
            pa.array([_set_key(s) for s in sets], pa.int64()),
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
        ]

    schema = pa.schema([("key", pa.int64()), ("n", pa.int64()), ("shingles", pa.list_(pa.int64()))])
    chosen = docs.select(F.col(f"`{text}`").alias("text"), F.xxhash64(doc_id, text).alias("row")).join(
        _if_small(rows), "row", "left_semi"
    )
    return map_texts(chosen, "text", [], schema, shingled).dropDuplicates(["key"])


def _regions(sets: DataFrame) -> DataFrame:
    """``key, region`` of the sets that share one of their rarest shingles with another set.

    A partner misses at most ``SPREAD`` shingles of a set, so it has one of the first
    ``SPREAD + 1`` in any order that is the same for all sets. Here the rarest come first.
    """
    every = sets.select("key", "n", F.explode("shingles").alias("shingle"))
    # Counted by themselves, so that no task gets all sets that hold a common passage.
    common = every.groupBy("shingle").agg(F.count("*").alias("found")).where("found > 1")
    shared = every.join(common, "shingle")
    rarest = Window.partitionBy("key").orderBy("found", "shingle")
    place = F.col("n") - F.count("*").over(Window.partitionBy("key")) + F.row_number().over(rarest)
    first = shared.withColumn("place", place).where(f"place <= {SPREAD} + 1")
    pivots = first.groupBy("shingle").agg(F.min("key").alias("pivot"))
    edges = first.join(pivots, "shingle").select("key", "pivot").where("key != pivot").distinct()
    return components(edges).select(F.col("node").alias("key"), F.col("root").alias("region"))


def _pivots(sets: DataFrame, draw: int = 0) -> DataFrame:
    """``region, pivots``: a few sets of every region, others for each ``draw``."""
    order = Window.partitionBy("region").orderBy(F.xxhash64("key", "region", F.lit(draw)))
    chosen = sets.select("region", "key").withColumn("i", F.row_number().over(order)).where(F.col("i") <= PIVOTS)
    pivot = F.struct("i", "key", "n", "shingles")
    return sets.join(chosen, ["region", "key"]).groupBy("region").agg(F.collect_list(pivot).alias("pivots"))


def _common(pivot: Column) -> tuple[Column, Column]:
    """How many shingles a set and a pivot have in common, and how many either has."""
    common = F.size(F.array_intersect("shingles", pivot["shingles"]))
    return common, F.col("n") + pivot["n"] - common


def _divide(large: DataFrame, by_pivots: bool) -> tuple[DataFrame, DataFrame]:
    """Divide regions of sets (``region, key, n, shingles``) into cells around pivots.

    The second table has the regions that stay whole: those whose sets would go to more than two
    cells on average; without ``by_pivots`` all.
    """

    def distance(pivot: Column) -> Column:
        common, either = _common(pivot)
        return F.struct((1 - common / either).alias("d"), pivot["i"].alias("i"))

    reach = 2 * (1 - PERCENT / 100) + 1e-9
    near = F.filter("distances", lambda x: x["d"] <= F.array_min("distances")["d"] + reach)
    placed = (
        large.join(_pivots(large), "region")
        .withColumn("distances", F.transform("pivots", distance))
        .select(*large.columns, F.transform(near, lambda x: x["i"]).alias("cells"))
        .checkpoint()
    )
    sizes = placed.groupBy("region").agg(F.count("*").alias("sets"), F.sum(F.size("cells")).alias("copies"))
    placed = placed.join(sizes, "region")
    separated = (F.col("copies") <= 2 * F.col("sets")) & F.lit(by_pivots)
    cells = placed.where(separated).select("region", *large.columns[1:], F.explode("cells").alias("cell"))
    return cells.select(F.xxhash64("region", "cell").alias("region"), *large.columns[1:]), placed.where(~separated).select(*large.columns)


def connect_alike(alike: DataFrame, region_sets: int) -> tuple[DataFrame, DataFrame]:
    """Edges ``a, b`` that connect most sets of each region, and the smaller regions that hold all other links.

    The first pivots are drawn from the whole region, and the one with the most links begins the
    connected sets. Further pivots are drawn from these, and whatever links to one joins them. Two
    connected sets need no comparison, so regions of connected sets alone are left out.
    """
    connected = others = alike
    edges = []
    for draw in range(DRAWS):

        def is_link(pivot: Column) -> Column:
            common, either = _common(pivot)
            return 100 * common >= PERCENT * either

        pivots = _pivots(connected, draw)
        linked = F.transform(F.filter("pivots", is_link), lambda pivot: pivot["key"])
        compared = others.join(pivots, "region").select(*alike.columns, linked.alias("linked")).checkpoint()
        if not draw:
            links_of = compared.select("region", F.explode("linked").alias("pivot")).groupBy("region", "pivot").count()
            first = links_of.groupBy("region").agg(F.max_by("pivot", F.struct("count", "pivot")).alias("first"))
            only_first = F.array_intersect("linked", F.array("first"))
            compared = compared.join(first, "region").select(*alike.columns, only_first.alias("linked"))
        joining = compared.where(F.size("linked") > 0)
        edges.append(joining.select(F.col("key").alias("a"), F.col("linked")[0].alias("b")))
        joined = joining.select(*alike.columns)
        connected = connected.union(joined) if draw else joined
        others = compared.where(F.size("linked") == 0).select(*alike.columns)

    def blocks(is_connected: bool) -> Column:
        return F.ceil(F.count_if(F.col("connected") == is_connected) * 2 / region_sets).cast("int")

    # Blocks of other sets come first. They are paired with all blocks, those of connected sets only with them.
    rows = others.withColumn("connected", F.lit(False)).union(connected.withColumn("connected", F.lit(True)))
    sizes = rows.groupBy("region").agg(blocks(False).alias("open"), blocks(True).alias("closed")).where("open > 0")
    own = F.expr("if(connected, open + pmod(xxhash64(key), closed), pmod(xxhash64(key), open))")
    paired = F.expr("explode(sequence(0, if(connected, open, open + closed) - 1))")
    pairs = rows.join(sizes, "region").select(*alike.columns, own.alias("own"), paired.alias("other"))
    region = F.xxhash64("region", F.least("own", "other"), F.greatest("own", "other"))
    return functools.reduce(DataFrame.union, edges), pairs.select(region.alias("region"), *alike.columns[1:])


def _join_region(region: pa.Table) -> pa.Table:
    """Link every set of a region to the smallest key that it is linked with, directly or through others."""
    region = region.combine_chunks()
    keys, n = region.column("key").to_numpy(), region.column("n").to_numpy()
    lists = region.column("shingles").combine_chunks()
    owner = np.repeat(np.arange(len(keys)), n)
    _, shingle = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    order = np.argsort(shingle, kind="stable")
    holders = owner[order]
    first = np.searchsorted(shingle[order], np.arange(shingle.max(initial=-1) + 2))
    starts = np.concatenate([[0], np.cumsum(n)])
    root = np.arange(len(keys))
    for i in range(len(keys)):
        mine = shingle[starts[i] : starts[i + 1]]
        sharing = np.concatenate([holders[first[s] : first[s + 1]] for s in mine.tolist()])
        common = np.bincount(sharing, minlength=len(keys))
        linked = root[100 * common >= PERCENT * (n[i] + n - common)]
        root[np.isin(root, linked)] = linked.min()
    least = np.full(len(keys), np.iinfo(np.int64).max)
    np.minimum.at(least, root, keys)
    return pa.table({"a": keys, "b": least[root]})


def links(sets: DataFrame, regions: DataFrame, region_sets: int = REGION_SETS) -> DataFrame:
    """Edges ``a, b`` between keys of sets that connect exactly what the links connect."""
    members = regions.checkpoint()
    rest = sets.join(_if_small(members), "key").select("region", "key", "n", "shingles")
    ready: list[DataFrame] = []
    alike: list[DataFrame] = []
    while True:
        size = members.groupBy("region").count()
        large = size.where(F.col("count") > region_sets).select("region").checkpoint()
        if large.isEmpty():
            break
        ready.append(rest.join(_if_small(large), "region", "left_anti"))
        cells, whole = _divide(rest.join(_if_small(large), "region", "left_semi").checkpoint(), len(ready) <= DIVISIONS)
        alike.append(whole)
        members = rest = cells.checkpoint()
    known = []
    if alike:
        edges, blocks = connect_alike(functools.reduce(DataFrame.union, alike).checkpoint(), region_sets)
        known.append(edges)
        ready.append(blocks)
    compared = functools.reduce(DataFrame.union, ready, rest).groupBy("region").applyInArrow(_join_region, "a long, b long")
    return functools.reduce(DataFrame.union, known, compared).where("a != b")


def _components(docs: DataFrame, doc_id: str, text: str, region_sets: int) -> tuple[DataFrame, DataFrame]:
    """The described documents, and for sets that several documents share or link to, who names them.

    The second table has the set's key ``of`` and ``named``, the ``doc_id`` and ``row`` of the first
    document of its component.
    """
    checkpoint_root(docs.sparkSession)
    described = _describe(docs, doc_id, text).checkpoint()
    first = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row")
    sets = (
        described.where("n > 0")
        .groupBy("key")
        .agg(F.min(first).alias("first"), F.count("*").alias("documents"))
        .checkpoint()
    )
    left = sets.join(_without_partner(docs, text), "key", "left_anti").select("first.row").checkpoint()
    shingled = _sets(docs, doc_id, text, left).checkpoint()
    linked = components(links(shingled, _regions(shingled), region_sets)).checkpoint()
    several = sets.join(_if_small(linked), F.col("key") == F.col("node"), "left").where(
        "root is not null or documents > 1"
    )
    several = several.select(F.col("key").alias("of"), F.coalesce("root", "key").alias("root"), "first").checkpoint()
    names = several.groupBy("root").agg(F.min("first").alias("named"))
    return described, several.join(names, "root").select("of", "named").checkpoint()


def link_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", region_sets: int = REGION_SETS) -> DataFrame:
    """Each document's shingles and component: ``doc_id, n_shingles, component_id``.

    Words are lower-cased (A-Z) and compared as runs of five; a shorter text counts as one run.
    Documents link if ``PERCENT`` of the shingles that either has are common to both. The
    component is named by the smallest ``doc_id`` that links lead to. A document without words
    links with nothing. Repeated ids are kept as rows of their own; a null id never names a
    component unless all its documents have none.
    """
    described, named = _components(docs, doc_id, text, region_sets)
    return described.join(_if_small(named), (described.key == named.of) & (F.col("n") > 0), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("named.doc_id", described.doc_id).alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each component, that with the smallest ``doc_id``.

    Of rows repeated with id and text, one stays. Documents without words all stay.
    """
    described, named = _components(docs, doc_id, text, REGION_SETS)
    linked = described.where("n > 0").join(_if_small(named), described.key == named.of)
    out = linked.where("row != named.row").select("row").distinct().checkpoint()
    row = F.xxhash64(F.col(f"`{doc_id}`"), F.col(f"`{text}`"))
    prefix = unused_prefix(docs)
    kept = docs.withColumn(f"{prefix}row", row).join(
        _if_small(out.withColumnRenamed("row", f"{prefix}row")), f"{prefix}row", "left_anti"
    )
    again = linked.groupBy("row").count().where("count > 1").select(F.col("row").alias(f"{prefix}row")).checkpoint()
    if not again.isEmpty():
        again = _if_small(again)
        repeated = kept.join(again, f"{prefix}row", "left_semi").dropDuplicates([f"{prefix}row"])
        kept = kept.join(again, f"{prefix}row", "left_anti").unionByName(repeated)
    return kept.select(*docs.columns)


def jaccard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of every document."""
    return link_documents(spark.read.parquet(table_path(data_dir, "documents")))
