"""Hard negatives against comparing every pair, and the curve that the blocks follow."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.llm import hard_negatives as hn

KIND = "vec_id long, label int, embedding array<float>"


def plain(rows, every):
    taking_part = {}
    for i, label, v in rows:
        if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v):
            row = (label, [math.floor(256 * float(np.float32(x))) for x in v])
            taking_part.setdefault(i, row)
    found = []
    for a, (label, v) in taking_part.items():
        if a % every:
            continue
        scores = {i: sum(map(int.__mul__, v, w)) for i, (_, w) in taking_part.items() if i != a}
        ranked = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in ranked if taking_part[i][0] == label][:5]:
            s = scores[p]
            fit = [i for i in ranked if taking_part[i][0] != label and 30 * s <= 100 * scores[i] <= 90 * s]
            found += [(a, p, k, i, s, scores[i]) for k, i in enumerate(fit[:10], 1)]
    return sorted(found)


@pytest.mark.parametrize("dims,bits", [(1, 3), (2, 3), (3, 2), (4, 2)])
def test_the_curve_visits_every_cell_by_steps_of_one(dims, bits):
    cells = np.array([*itertools.product(range(2**bits), repeat=dims)])
    keys = hn.hilbert_keys(cells, bits)
    assert sorted(keys.tolist()) == [*range(len(cells))]
    path = cells[np.argsort(keys)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_result_equals_comparing_all_pairs(spark, monkeypatch):
    rng = random.Random(2)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(12)]
    rows = []
    for i in range(600):
        centre = rng.choice(centres)
        rows.append((i, rng.randrange(4), [x + rng.gauss(0, 0.1) for x in centre]))
    rows += [(600 + i, i % 3, rows[0][2]) for i in range(40)]  # ties
    rows += [(700, None, [1.0] * 6), (710, 1, None), (720, 1, [1.0, None] * 3), (730, 1, [math.nan] * 6), (740, 1, [math.inf] * 6)]
    rows += [(None, 1, [1.0] * 6), (750, 9, [0.5] * 6), (760, 2, [1.0, 2.0]), rows[10]]
    asked = []
    whole = hn._with_blocks

    def counted(*args):
        asked.append(whole(*args).count())
        return whole(*args)

    monkeypatch.setattr(hn, "_with_blocks", counted)
    monkeypatch.setattr(hn, "ANCHORS_PER_TASK", 40)
    df = spark.createDataFrame([(*r, "clash", "clash") for r in rows], f"{KIND}, block string, score string").repartition(3)
    found = hn.hard_negatives(df, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain(rows, 10)
    # The zone maps leave out blocks for positives and for negatives.
    assert asked[0] < 0.75 * 65 * hn.LEAST_BLOCKS and asked[1] < 5 * 65 * hn.LEAST_BLOCKS
    assert hn.hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_result_on_the_embeddings_equals_comparing_all_pairs(spark):
    df = spark.read.parquet(f"{data_dir('sf0.01')}/embeddings.parquet")
    rows = [tuple(r) for r in df.select("vec_id", "label", "embedding").collect()]
    found = hn.hard_negatives(df, F.col("vec_id") % 100 == 0)
    assert sorted(map(tuple, found.collect())) == plain(rows, 100)
