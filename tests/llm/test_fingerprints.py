"""SimHash fingerprints and the components that they link, against plain comparisons."""

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.llm import fingerprints as fp


def plain_components(prints):
    """Smallest index that each fingerprint leads to, by comparing all pairs."""
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in itertools.combinations(range(len(prints)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= fp.RADIUS:
            a, b = sorted((find(i), find(j)))
            root[b] = a
    return [find(i) for i in range(len(prints))]


def test_fingerprints_equal_those_of_single_hashes(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["Ab", "b", "é", "x y", "Z9"], k=n)) for n in (1, 3, 4, 5, 60, 700)]
    texts += ["", None, " \n\t ", "one\x0btwo\r\nthree  four\tfive"]
    runs = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))
        runs.append([" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else [])
    hashed = {r.run: r.h % 2**64 for r in spark.createDataFrame([(r,) for r in {*sum(runs, [])}], "run string").select("run", F.xxhash64("run").alias("h")).collect()}
    for text, mine in zip(texts, runs, strict=True):
        expected = sum(1 << b for b in range(64) if 2 * sum(hashed[r] >> b & 1 for r in mine) > len(mine))
        assert fp.fingerprint(text) == expected


@pytest.mark.parametrize(("parts", "tile"), [(1, 40), (2, 7), (4, 1000), (8, 1000)])
def test_tiles_find_all_links(spark, parts, tile):
    rng = random.Random(parts)
    prints = {rng.getrandbits(64) for _ in range(60)} | {0, 2**64 - 1, 1, 31, 2**63}
    for p in list(prints):
        for _ in range(rng.randrange(4)):
            for b in rng.sample(range(64), rng.randint(1, 6)):
                p ^= 1 << b
            prints.add(p)
    prints = sorted(prints)
    rows = [(int(np.uint64(p).view(np.int64)),) for p in prints]
    edges = fp.links(spark.createDataFrame(rows, "f long"), tile, parts).collect()
    for a, b in edges:
        assert a != b
    index = {r[0]: i for i, r in enumerate(rows)}
    root = np.arange(len(prints))
    fp._join_roots(root, *(np.array([index[e[i]] for e in edges], int) for i in (0, 1)))
    assert root.tolist() == plain_components(prints)


def test_documents_get_the_smallest_id_of_their_component(spark):
    rng = random.Random(8)
    base = [" ".join(rng.choices("abcdefghijklmnop", k=300)) for _ in range(30)]
    near = [t.replace(" a ", " q ", 1) for t in base for _ in range(2)]
    texts = [*base, *near, None, "", base[0], "one word"]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)] + [(5, base[5], "again", 1), (None, base[6], "no id", 1), (None, "alone", "", 1)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, fingerprint string, n long").repartition(3)
    found = fp.link_fingerprints(docs)
    prints = [fp.fingerprint(t) for _, t, *_ in rows]
    roots = plain_components(prints)
    groups = {}
    for (i, *_), root in zip(rows, roots, strict=True):
        groups.setdefault(root, []).append(i)
    least = {root: min((i for i in ids if i is not None), default=None) for root, ids in groups.items()}
    expected = [(i, f"{p:016x}", least[root]) for (i, *_), p, root in zip(rows, prints, roots, strict=True)]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))
    assert fp.link_fingerprints(docs.limit(0)).count() == 0


def test_components_of_the_corpus_equal_comparing_all(spark):
    found = fp.fingerprints_job(spark, data_dir("sf0.01")).collect()
    ids = sorted(found, key=lambda r: r.doc_id)
    roots = plain_components([int(r.fingerprint, 16) for r in ids])
    assert [r.component_id for r in ids] == [ids[i].doc_id for i in roots]
