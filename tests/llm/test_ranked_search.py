"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from tests.conftest import data_dir
from tillroll.llm import ranked_search


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))


def plain_ranking(docs, queries):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n = sum(c.total() > 0 for _, c in counts)
    total = sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in dict.fromkeys(queries):
        scored = []
        for doc, c in counts:
            m = 100 - 25 + 25 * c.total() * n // max(1, total)
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t in terms(text)
                if c[t]
            )
            if score > 0:
                scored.append((-score, doc is None, doc or 0))
        rows += [(item, k, None if none else doc, -s) for k, (s, none, doc) in enumerate(sorted(scored)[:20], 1)]
    return sorted(rows, key=str)


@pytest.mark.parametrize("at_once", [40, 50_000])
def test_ranking_equals_scoring_everything(spark, monkeypatch, at_once):
    monkeypatch.setattr(ranked_search, "DOCUMENTS_AT_ONCE", at_once)
    monkeypatch.setattr(ranked_search, "QUERIES_PER_PASS", 7)
    rng = random.Random(at_once)
    vocabulary = [f"{c}{i}" for c in "abé" for i in range(60)]
    texts = [" ".join(rng.choices(vocabulary, weights=range(180, 0, -1), k=rng.randrange(1, 80))) for _ in range(250)]
    docs = [*enumerate([*texts, None, "", "?!", texts[3], texts[3].upper(), "A0,a0;a0"]), (4, texts[4]), (None, texts[5])]
    queries = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(1, 12)))) for i in range(15)]
    queries += [(20, None), (21, "nowhere"), (22, texts[3]), (22, texts[3]), (23, "a0 A0-a0 b7"), (None, "é1")]
    df = spark.createDataFrame([(*d, "clash", "clash") for d in docs], "doc_id long, text string, score string, item_id string").repartition(3)
    found = ranked_search.rank_documents(df, spark.createDataFrame(queries, "item_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == plain_ranking(docs, queries)
    assert ranked_search.rank_documents(df.limit(0), spark.createDataFrame(queries, "item_id long, text string")).count() == 0
    assert ranked_search.rank_documents(df, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_benchmark_ranking_equals_scoring_everything(spark):
    folder = data_dir("sf0.01")
    read = [spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark")]
    docs, items = read[0].select("doc_id", "text").collect(), read[1].select("item_id", "text").collect()
    found = ranked_search.search_job(spark, folder)
    assert sorted(map(tuple, found.collect()), key=str) == plain_ranking([*map(tuple, docs)], [*map(tuple, items)])
