"""Mine hard negatives: vectors with another label that score nearly as high as the right ones.

The vectors are stored as Parquet blocks along a Hilbert curve, which keeps neighbours together. Each
block has a zone map, the least and the greatest value of each component. From these follow bounds,
by interval arithmetic, for the score of an anchor with any vector of the block. An anchor is only
compared with blocks that can hold what it looks for: first its best positives, of which those in its
own block set a limit, then negatives within a window below each positive's score.

Zone maps rule out much where vectors form clusters, and little where they are spread evenly over
many components. The result is exact either way.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tillroll.llm.words import mix
from tillroll.sources import checkpoint_root

POSITIVES, NEGATIVES = 5, 10
LOW_PERCENT, HIGH_PERCENT = 30, 90
SCALE = 256
# The curve runs through the components that vary most.
COORDINATES, BITS = 8, 4
LEAST_BLOCKS, BLOCK_ROWS = 32, 250_000
ANCHORS_PER_TASK = 50_000
SCORES_AT_ONCE = 2_000_000

VECTOR = "vec_id long, label long, vector binary"
ASKED = "anchor_id long, label long, vector binary, positive_id long, positive_score long"
FOUND = "anchor_id long, positive_id long, positive_score long, other_id long, score long"


def _rows(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [table.column(n).fill_null(0).to_numpy() for n in names]


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Packed vectors as rows; shorter ones end in zeros."""
    packed = vectors.to_pylist()
    width = max(map(len, packed), default=0)
    return np.frombuffer(b"".join(v.ljust(width, b"\0") for v in packed), np.int32).reshape(len(packed), width // 4)


def whole_vectors(vectors: DataFrame, vec_id: str, label: str, vector: str) -> DataFrame:
    """``vec_id, label, vector`` with components times 256, rounded down, of the rows that take part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            sizes = lists.value_lengths().fill_null(0).to_numpy()
            flat = np.floor(SCALE * lists.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False))
            finite = np.isfinite(flat)
            kept = np.bincount(np.repeat(np.arange(len(sizes)), sizes), ~finite, len(sizes)) == 0
            flat = np.clip(np.where(finite, flat, 0), -(2**31), 2**31 - 1).astype(np.int32)
            ends = np.cumsum(sizes)
            packed = [flat[a:b].tobytes() for a, b in zip((ends - sizes)[kept].tolist(), ends[kept].tolist(), strict=True)]
            chosen = [batch.column(i).filter(pa.array(kept)) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*chosen, pa.array(packed, pa.binary())], names=["vec_id", "label", "vector"])

    named = vectors.select(*(F.col(f"`{c}`").alias(n) for c, n in ((vec_id, "vec_id"), (label, "label"), (vector, "vector"))))
    complete = named.dropna().select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "vector")
    first = F.min(F.struct("label", "vector")).alias("first")
    return complete.mapInArrow(run, VECTOR).groupBy("vec_id").agg(first).select("vec_id", "first.*")


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Where each row of coordinates of ``bits`` bits lies on the Hilbert curve (Skilling's method)."""
    x = [c.astype(np.int64) for c in cells.T]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for c in x:
            turned = (c >> bit & 1) == 1
            swapped = np.where(turned, 0, (x[0] ^ c) & low)
            x[0] ^= np.where(turned, low, swapped)
            if c is not x[0]:
                c ^= swapped
    for a, b in zip(x, x[1:], strict=False):
        b ^= a
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for c in x:
            keys = keys << 1 | ((c ^ flip) >> bit & 1)
    return keys


def _spread(vectors: DataFrame) -> list[T.Row]:
    """Components that vary most: ``i, mean, deviation``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("vector")).astype(np.float64)
            columns = [np.arange(x.shape[1]), x.sum(axis=0), (x * x).sum(axis=0)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["i", "total", "squares"])

    n = max(1, vectors.count())
    mean = F.sum("total") / n
    sums = vectors.select("vector").mapInArrow(run, "i long, total double, squares double").groupBy("i")
    spread = sums.agg(mean.alias("mean"), F.sqrt(F.greatest(F.sum("squares") / n - mean * mean, F.lit(1.0))).alias("deviation"))
    return spread.orderBy(F.desc("deviation"), "i").limit(COORDINATES).collect()


def store_blocks(vectors: DataFrame, blocks: int) -> DataFrame:
    """``vectors`` in blocks of about equal size along the curve, stored beside the checkpoints, with ``block``."""
    axes = _spread(vectors)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("vector"))
            x = np.pad(x, ((0, 0), (0, max(0, 1 + max((a.i for a in axes), default=0) - x.shape[1]))))
            steps = [(x[:, a.i] - a.mean) / a.deviation * 2 ** (BITS - 2) + 2 ** (BITS - 1) for a in axes]
            cells = np.clip(np.array([*steps, np.zeros(len(x))]), 0, 2**BITS - 1).astype(np.int64).T[:, : len(axes) or 1]
            # Equal vectors are told apart, so that they don't all go to one block.
            apart = (mix(batch.column("vec_id").to_numpy().view(np.uint64)) >> np.uint64(34)).astype(np.int64)
            key = hilbert_keys(cells, BITS) << 30 | apart
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(key)], names=[*batch.schema.names, "key"])

    on_curve = vectors.mapInArrow(keyed, f"{VECTOR}, key long")
    shares = [i / blocks for i in range(1, blocks)]
    bounds = np.array(on_curve.agg(F.percentile_approx("key", shares)).first()[0] or [], np.int64)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = np.searchsorted(bounds, batch.column("key").to_numpy()).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(block)], names=[*batch.schema.names[:3], "block"])

    spark = vectors.sparkSession
    path = f"{checkpoint_root(spark)}/vectors_{uuid.uuid4().hex}"
    kind = f"{VECTOR}, block int"
    on_curve.mapInArrow(placed, kind).repartition("block").write.partitionBy("block").parquet(path)
    return spark.read.schema(kind).parquet(path)


def zone_maps(stored: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The blocks, and the least and greatest values of their components."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, block = matrix(batch.column("vector")), batch.column("block").to_numpy()
            for b in np.unique(block).tolist():
                own, i = x[block == b], np.arange(x.shape[1])
                columns = [np.full(len(i), b, np.int32), i, own.min(axis=0), own.max(axis=0)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["block", "i", "low", "high"])

    zones = stored.select("vector", "block").mapInArrow(run, "block int, i long, low int, high int")
    found = zones.groupBy("block", "i").agg(F.min("low").alias("low"), F.max("high").alias("high")).toArrow()
    block, i, low, high = _rows(found, "block", "i", "low", "high")
    blocks, at = np.unique(block, return_inverse=True)
    maps = np.zeros((2, len(blocks), int(i.max(initial=-1)) + 1))
    maps[0, at, i], maps[1, at, i] = low, high
    return blocks, maps[0], maps[1]


def _with_blocks(asked: DataFrame, zones: tuple, wanted: Callable[[np.ndarray, np.ndarray, pa.RecordBatch], np.ndarray]) -> DataFrame:
    """A row of ``asked`` for each block that it has to be compared with, given the bounds of its scores there."""
    blocks, low, high = zones

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("vector")).astype(np.float64)
            x = np.pad(x, ((0, 0), (0, low.shape[1] - x.shape[1])))
            up, down = np.maximum(x, 0), np.minimum(x, 0)
            row, at = np.nonzero(wanted(up @ low.T + down @ high.T, up @ high.T + down @ low.T, batch))
            chosen = batch.select(["anchor_id", "label", "vector", "positive_id", "positive_score"]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*chosen.columns, pa.array(blocks[at].astype(np.int32))], names=[*chosen.schema.names, "block"])

    return asked.mapInArrow(run, f"{ASKED}, block int")


def first_of_each(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest allowed scores of each row; equal ones by column."""
    held = np.where(allowed, scores, np.iinfo(np.int64).min)
    if k < held.shape[1]:
        allowed = allowed & (held >= np.partition(held, -k, axis=1)[:, -k, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[kept], column[kept]


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, by the fast way where it is exact."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    largest = float(np.abs(a.astype(np.float64)).max(initial=0)) * float(np.abs(b.astype(np.float64)).max(initial=0)) * width
    kind = np.float64 if largest < 2**53 else np.int64
    return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)


def _compare(stored: DataFrame, asked: DataFrame, parts: int, negatives: bool) -> DataFrame:
    """The best of each block for each row of ``asked``: positives, or negatives within the window."""

    def run(anchors: pa.Table, block: pa.Table) -> pa.Table:
        out = []
        if len(anchors) and len(block):
            block = block.sort_by("vec_id")
            ids, labels = _rows(block, "vec_id", "label")
            vectors = matrix(block.column("vector"))
            step = max(1, SCORES_AT_ONCE // len(ids))
            for i in range(0, len(anchors), step):
                own, label, score = _rows(some := anchors.slice(i, step), "anchor_id", "label", "positive_score")
                products = _products(matrix(some.column("vector")), vectors)
                same = label[:, None] == labels
                if negatives:
                    low, high = LOW_PERCENT * score[:, None], HIGH_PERCENT * score[:, None]
                    allowed = ~same & (low <= 100 * products) & (100 * products <= high)
                else:
                    allowed = same & (own[:, None] != ids)
                row, column = first_of_each(products, allowed, NEGATIVES if negatives else POSITIVES)
                chosen = some.select(["anchor_id", "positive_id", "positive_score"]).take(pa.array(row))
                out.append(chosen.append_column("other_id", pa.array(ids[column])).append_column("score", pa.array(products[row, column])))
        kind = pa.schema([(c.split()[0], pa.int64()) for c in FOUND.split(", ")])
        return pa.concat_tables([t.cast(kind) for t in out]) if out else kind.empty_table()

    needed = [row.block for row in asked.select("block").distinct().collect()]
    blocks = stored.where(F.col("block").isin(needed)).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    asked = asked.withColumn("part", F.pmod(F.xxhash64("anchor_id"), F.lit(parts)).cast("int"))
    return asked.groupBy("block", "part").cogroup(blocks.groupBy("block", "part")).applyInArrow(run, FOUND)


def _best(found: DataFrame, k: int, *per: str) -> DataFrame:
    order = Window.partitionBy(*per).orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchor: Column, vec_id: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """The hardest negatives for each positive of each anchor.

    A row takes part if it has an id, a label and a vector of finite numbers; of rows with equal ids
    only the first by label and vector does. Components are multiplied by 256 and rounded down, and a
    score is an inner product; the shorter of two vectors counts as ending in zeros. ``anchor`` is a
    condition on ``vec_id``. An anchor's positives are the ``POSITIVES`` other rows of its label that
    score highest, equal scores by ``vec_id``. For each, the result has the ``NEGATIVES`` highest
    scoring rows of other labels with ``LOW_PERCENT`` to ``HIGH_PERCENT`` per cent of its score:
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    checkpoint_root(vectors.sparkSession)
    whole = whole_vectors(vectors, vec_id, label, vector).checkpoint()
    stored = store_blocks(whole, max(LEAST_BLOCKS, whole.count() // BLOCK_ROWS))
    zones = zone_maps(stored)
    none = F.lit(None).cast("long")
    anchors = stored.where(anchor).select(F.col("vec_id").alias("anchor_id"), "label", "vector", none.alias("positive_id"), none.alias("positive_score"), "block")
    parts = 1 + anchors.count() // ANCHORS_PER_TASK

    near = _compare(stored, anchors, parts, negatives=False).checkpoint()
    # The score that a positive from another block needs, once there are enough in the own block.
    limit = near.groupBy(F.col("anchor_id").alias("of")).agg(F.when(F.count("*") >= POSITIVES, F.min("score")).alias("limit"))
    limited = anchors.join(limit, F.col("anchor_id") == F.col("of"), "left").drop("of")

    def may_beat(low: np.ndarray, high: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
        limit = batch.column("limit").fill_null(np.iinfo(np.int64).min).to_numpy()
        return (high >= limit[:, None]) & (batch.column("block").to_numpy()[:, None] != zones[0])

    far = _compare(stored, _with_blocks(limited, zones, may_beat), parts, negatives=False)
    positives = _best(near.union(far), POSITIVES, "anchor_id").checkpoint()

    def may_hold_negatives(low: np.ndarray, high: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
        score = batch.column("positive_score").to_numpy()[:, None]
        return (LOW_PERCENT * score <= 100 * high) & (100 * low <= HIGH_PERCENT * score) & (score >= 0)

    chosen = positives.select("anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"))
    windows = chosen.join(anchors.select("anchor_id", "label", "vector"), "anchor_id")
    found = _compare(stored, _with_blocks(windows, zones, may_hold_negatives), parts, negatives=True)
    return _best(found, NEGATIVES, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
