"""The Jaccard join against comparing every pair, on made-up texts."""

import random
import re

import pytest

from tillroll.llm import jaccard_join
from tillroll.llm.components import components

SCHEMA = "doc_id long, text string, n long, key string, named string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    """Size and component of each row by comparing all pairs."""
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    least = {r: min(i for (i, _), other in zip(rows, root, strict=True) if other == r) for r in root}
    return sorted((i, len(s), least[r]) for (i, _), s, r in zip(rows, sets, root, strict=True))


def texts():
    rng = random.Random(7)

    def words(n):
        return [f"{rng.choice('abcdefgh')}{rng.randrange(400)}" for _ in range(n)]

    passage, out = words(60), [None, "", " \n", "one", "One", "one two three", "a b c d e", "A b c d e", "a b c d e f"]
    for size in (9, 14, 40, 150):
        base = words(size)
        for changes in (0, 0, 1, 1, 2, 3, 5, 8, 13):
            copy = base.copy()
            for _ in range(changes):
                copy[rng.randrange(size)] = words(1)[0]
            out.append(" ".join(copy))
    chain = words(100)
    for i in range(12):  # each close to the next, the ends far apart
        chain = [*chain[4:], *words(4)]
        out.append(" ".join(chain))
    out += [" ".join([*words(rng.randrange(5, 80)), *passage, *words(40)]) for _ in range(40)]
    return out + [" ".join(words(rng.randrange(1, 90))) for _ in range(60)]


@pytest.mark.parametrize("region_sets", [500, 6])
def test_components_equal_comparing_all_pairs(spark, region_sets):
    rows = [(100 - i if i % 2 else 500 + i, t) for i, t in enumerate(texts())]
    df = spark.createDataFrame([(*r, i, "clash", "clash") for i, r in enumerate(rows)], SCHEMA).repartition(5)
    found = jaccard_join.link_documents(df, region_sets=region_sets)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_near_copies_cost_in_proportion_to_their_number(spark):
    rng = random.Random(3)
    rows = []
    for i in range(800):  # made-up sets: most lack up to 15 of 200 shingles, every hundredth up to 60
        kept = rng.sample(range(200), 200 - rng.randrange(60 if i % 100 == 0 else 15))
        rows.append((1, i, len(kept), kept))
    sets = spark.createDataFrame(rows, "region long, key long, n long, shingles array<long>")
    edges, regions = jaccard_join.connect_alike(sets, region_sets=20)
    assert edges.count() > 780
    assert regions.count() < 3 * len(rows)
    found = jaccard_join.links(sets.select("key", "n", "shingles"), sets.select("key", "region"), region_sets=20)
    assert {r.root for r in components(found).collect()} == {0}


def test_one_document_of_each_component_stays(spark):
    rows = [(3, "a b c d e f g"), (2, "A b c d e f g"), (2, "A b c d e f g"), (None, "a b c d e f g")]
    rows += [(5, "other"), (None, None), (7, None)]
    df = spark.createDataFrame([(*r, 0, "clash", "clash") for r in rows], SCHEMA)
    kept = jaccard_join.keep_one_of_each(df)
    assert kept.columns == df.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, ""), (2, "A b c d e f g"), (5, "other"), (7, "")]
    assert jaccard_join.keep_one_of_each(df.limit(0)).count() == jaccard_join.link_documents(df.limit(0)).count() == 0


def test_components_of_chains_and_rings(spark):
    chain = [(i, i + 1) for i in range(50)]
    edges = [*chain, (100, 101), (101, 102), (102, 100), (200, 200), (7, 3)]
    found = dict(components(spark.createDataFrame(edges, "x long, y long")).collect())
    assert found == {i: 0 for i in range(51)} | {100: 100, 101: 100, 102: 100, 200: 200}
