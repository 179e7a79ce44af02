"""Find near duplicates by SimHash fingerprints that differ in few bits, all of them.

Fingerprints are compared exactly, a tile with a tile at a time, by exclusive-or and bit counts on
whole arrays. Two fingerprints within ``RADIUS`` bits have bit counts that differ by no more than
that. So tiles hold fingerprints of equal bit counts, and pairs of tiles whose counts lie further
apart are never made. The same is true of the parts of a fingerprint taken together: the more
fingerprints there are, the more parts are counted apart, and the more pairs of tiles fall away.

Equal fingerprints are one from the start, however many documents have them. A pair of tiles returns
an edge for each fingerprint at most, which joins it to one that it is linked with, so a large group
of near copies costs no more than its members.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.llm.components import components
from tillroll.llm.frames import if_small, map_texts, values
from tillroll.sources import checkpoint_root, table_path

SHINGLE_WORDS = 4
SEED = 42
RADIUS = 4
TILE = 100_000
# From so many fingerprints on, the bits are counted in so many parts.
PARTS = {0: 2, 5_000_000: 4, 1_000_000_000: 8}
HASHES_AT_ONCE = 50_000
PAIRS_AT_ONCE = 1 << 18

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None) -> int:
    """The SimHash of a text's runs of four words (A-Z lower-cased): a bit is set if most hashes have it.

    A shorter text is one run; one without words has fingerprint 0.
    """
    words = text.encode().translate(_LOWER).split() if text else []  # exactly the blanks U+0020, U+0009 to U+000D
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(itertools.accumulate(map(len, words), lambda end, n: end + 1 + n))
    last = ends[SHINGLE_WORDS - 1 :] or ends[-1:]
    starts = [0, *(end + 1 for end in ends[: len(last) - 1])]
    hashed = xxhash.xxh64_intdigest
    found = np.fromiter((hashed(joined[a:b], SEED) for a, b in zip(starts, last, strict=True)), np.uint64, len(last))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(found), HASHES_AT_ONCE):
        part = found[i : i + HASHES_AT_ONCE]
        ones += np.unpackbits(part.astype(">u8").view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(found)).tobytes())


def with_fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and the fingerprint of each whole text, as a signed 64-bit number."""

    def of(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(np.array([fingerprint(t) for t in values(texts)], np.uint64).view(np.int64))]

    renamed = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    return map_texts(renamed, "text", ["doc_id"], pa.schema([("fingerprint", pa.int64())]), of)


def _steps(parts: int) -> list[tuple[int, ...]]:
    """How the bit counts of two fingerprints within the radius can differ, each difference in one direction."""
    near: list[tuple[int, ...]] = [()]
    for _ in range(parts):
        near = [(*s, d) for s in near for d in range(-RADIUS, RADIUS + 1) if sum(map(abs, s)) + abs(d) <= RADIUS]
    return [s for s in near if s >= (0,) * parts]


def _join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Let the sets that ``a`` and ``b`` are in have one root, the smallest."""
    while len(a):
        a, b = root[a], root[b]
        apart = a != b
        a, b = np.maximum(a, b)[apart], np.minimum(a, b)[apart]
        np.minimum.at(root, a, b)
        while (root[root] != root).any():
            root[:] = root[root]


def link_tiles(left: np.ndarray, right: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect what is linked between two tiles, or within one if there is no second."""
    every = left if right is None else np.concatenate([left, right])
    against = every if right is None else right
    offset = len(every) - len(against)
    root = np.arange(len(every))
    rows = max(1, PAIRS_AT_ONCE // max(1, len(against)))
    for i in range(0, len(left), rows):
        a, b = np.nonzero(np.bitwise_count(left[i : i + rows, None] ^ against) <= RADIUS)
        _join_roots(root, a + i, b + offset)
    moved = np.flatnonzero(root != np.arange(len(every)))
    return every[moved], every[root[moved]]


def links(fingerprints: DataFrame, tile: int = TILE, parts: int | None = None) -> DataFrame:
    """Edges ``a, b`` between distinct fingerprints that connect exactly what the links connect.

    ``fingerprints`` has one column. ``parts`` says in how many parts bits are counted.
    """
    found = fingerprints.toDF("fingerprint")
    size = found.count()
    parts = parts or max(p for least, p in PARTS.items() if size >= least)
    width = 64 // parts
    mask = (1 << width) - 1 if parts > 1 else -1
    counts = [F.bit_count(F.shiftrightunsigned("fingerprint", i * width).bitwiseAND(mask)) for i in range(parts)]
    # A cell is a number whose digits are the bit counts; steps between cells are differences of such numbers.
    base = width + 2 * RADIUS + 1
    cell = sum((c.cast("long") * base**i for i, c in enumerate(counts)), F.lit(0).cast("long"))
    celled = found.select("fingerprint", cell.alias("cell"))
    largest = celled.groupBy("cell").count().agg(F.max("count")).first()[0] or 0
    tiles = -(-largest // tile) or 1
    steps = np.array([sum(d * base**i for i, d in enumerate(s)) for s in _steps(parts)])
    schema = pa.schema([("pair", pa.int64()), ("second", pa.bool_()), ("fingerprint", pa.int64())])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each fingerprint for every pair of tiles that it is in, as one of the first or of the second tile."""
        for batch in batches:
            prints, cells = (batch.column(i).to_numpy() for i in (0, 1))
            own = prints.view(np.uint64) % np.uint64(tiles)
            for k, step in enumerate(steps.tolist()):
                for other in range(tiles):
                    for second in (False, True):
                        low, high = (np.full(len(own), other), own) if second else (own, np.full(len(own), other))
                        kept = (low < high) | (~np.bool_(second) & (low == high)) if step == 0 else np.ones(len(own), bool)
                        lower = cells - step if second else cells
                        pair = ((lower * len(steps) + k) * tiles + low.astype(np.int64)) * tiles + high.astype(np.int64)
                        columns = [pair[kept], np.full(kept.sum(), second), prints[kept]]
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=schema)

    def compare(pair: pa.Table) -> pa.Table:
        second = pair.column("second").to_numpy()
        prints = pair.column("fingerprint").to_numpy().view(np.uint64)
        within = (pair.column("pair")[0].as_py() // tiles**2) % len(steps) == zero
        low, high = pair.column("pair")[0].as_py() // tiles % tiles, pair.column("pair")[0].as_py() % tiles
        a, b = link_tiles(prints[~second], None if within and low == high else prints[second])
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    zero = int(np.flatnonzero(steps == 0)[0])
    dealt = celled.mapInArrow(deal, from_arrow_schema(schema))
    return dealt.groupBy("pair").applyInArrow(compare, "a long, b long")


def link_fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's fingerprint and component: ``doc_id, fingerprint, component_id``.

    ``fingerprint`` is 16 hexadecimal digits. Documents link if their fingerprints differ in
    ``RADIUS`` bits or fewer; texts without words have fingerprint 0 and link like any other. A
    component is named by the smallest ``doc_id`` that links lead to. Repeated rows are kept; a null
    id never names a component unless all its documents have none.
    """
    checkpoint_root(docs.sparkSession)
    described = with_fingerprints(docs, doc_id, text).checkpoint()
    first = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id")
    distinct = described.groupBy("fingerprint").agg(F.min(first).alias("first"), F.count("*").alias("documents")).checkpoint()
    linked = components(links(distinct.select("fingerprint")))
    several = distinct.join(linked, F.col("fingerprint") == F.col("node"), "left").where("root IS NOT NULL OR documents > 1")
    several = several.select(F.col("fingerprint").alias("of"), F.coalesce("root", "fingerprint").alias("root"), "first").checkpoint()
    names = several.groupBy("root").agg(F.min("first").alias("named"))
    named = several.join(names, "root").select("of", "named").checkpoint()
    return described.join(if_small(named), F.col("fingerprint") == F.col("of"), "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("of").isNull(), F.col("doc_id")).otherwise(F.col("named.doc_id")).alias("component_id"),
    )


def fingerprints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint and the component of every document."""
    return link_fingerprints(spark.read.parquet(table_path(data_dir, "documents")))
