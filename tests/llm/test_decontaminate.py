"""Benchmark items in documents, against comparing every window of every document."""

import random
import string
import time
from collections import Counter

import pyarrow as pa

from tillroll.llm import decontaminate

SCHEMA = "doc_id long, text string, _matches string"


def words(rng, n):
    return ["".join(rng.choices("aeinorst", k=rng.randint(2, 8))) for _ in range(n)]


def case():
    rng = random.Random(11)
    items = [words(rng, n) for n in (15, 30, 59, 24, 40, 3)]
    items.append([*items[3][:12], *words(rng, 12)])  # shares half of another item
    docs = [words(rng, n) for n in (5, 40, 300, 900)]
    for item in items:
        for changes in (0, 1, 2, 6):
            copy = item.copy()
            for _ in range(changes):
                at = rng.randrange(len(copy))
                copy[at : at + 1] = rng.choice([words(rng, 1), [], words(rng, 2)])
            docs.append([*words(rng, rng.randrange(60)), *copy, *words(rng, rng.randrange(60))])
        docs.append(item[: len(item) // 2])
    return items, docs


def most_similar(doc, item, weight):
    """The best weighted similarity of any window of the item's length."""
    size = min(5, len(item))
    bag = Counter(tuple(item[i : i + size]) for i in range(len(item) - size + 1))
    length, best = min(len(item), len(doc)), 0.0
    for first in range(len(doc) - length + 1):
        window = doc[first : first + length]
        found = Counter(tuple(window[i : i + size]) for i in range(length - size + 1))
        total = sum(weight.get(s, 1) * n for s, n in (found | bag).items())
        best = max(best, sum(weight.get(s, 1) * n for s, n in (found & bag).items()) / total)
    return best


def test_matches_equal_comparing_every_window(spark):
    items, docs = case()
    held = Counter(s for item in items for s in {tuple(item[i : i + min(5, len(item))]) for i in range(max(1, len(item) - 4))})
    weight = {s: 1 / n for s, n in held.items()}
    expected = {
        (d, i): round(similarity, 4)
        for d, doc in enumerate(docs)
        for i, item in enumerate(items)
        if (similarity := most_similar(doc, item, weight)) >= 0.8
    }
    punctuated = [" ".join(w.title() + random.choice(["", ",", ".\n"]) for w in doc) for doc in docs]
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(punctuated)], SCHEMA)
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = decontaminate.with_matches(df, bench, "match", least_words=1).selectExpr("doc_id", "inline(match)").collect()
    assert {(r.doc_id, r.item_id): round(r.similarity, 4) for r in found} == expected
    assert len(expected) > len(items)
    for r in found:
        if r.similarity == 1:
            at = r.first_word
            assert docs[r.doc_id][at : at + len(items[r.item_id])] == items[r.item_id]
    kept = decontaminate.drop_contaminated(df, bench)
    assert kept.columns == df.columns
    long_enough = {i for i, item in enumerate(items) if len(item) >= decontaminate.LEAST_WORDS}
    assert {r.doc_id for r in kept.collect()} == set(range(len(docs))) - {d for d, i in expected if i in long_enough}


def test_odd_rows_and_several_passes(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "ITEMS_PER_PASS", 1)
    item = " ".join(words(random.Random(1), 20))
    df = spark.createDataFrame([(1, None, ""), (2, "", ""), (3, item, ""), (3, item, ""), (4, string.punctuation, "")], SCHEMA)
    bench = spark.createDataFrame([(7, item), (8, item), (9, None), (None, ""), (10, "short one")], "item_id long, text string")
    found = decontaminate.with_matches(df, bench, "match").selectExpr("doc_id", "inline(match)").collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(3, 7), (3, 7), (3, 8), (3, 8)]
    assert decontaminate.drop_contaminated(df, bench.limit(0)).count() == 5
    assert decontaminate.drop_contaminated(df.limit(0), bench).count() == 0


def test_neither_repeated_items_nor_passes_change_a_similarity(spark, monkeypatch):
    rng = random.Random(4)
    item, start = words(rng, 59), words(rng, 8)
    others = [[*start, *words(rng, 50)] for _ in range(4)]
    edited = [[*t[:30], "changed", *t[31:]] for t in (item, *others)]
    df = spark.createDataFrame([(i, " ".join(t), "") for i, t in enumerate(edited)], SCHEMA)
    texts = [" ".join(item), " ".join(item).title() + ".", *(" ".join(t) for t in others)]
    bench = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    results = []
    for size in (100, 1):
        monkeypatch.setattr(decontaminate, "ITEMS_PER_PASS", size)
        found = decontaminate.with_matches(df, bench, "match").selectExpr("doc_id", "inline(match)").collect()
        results.append({(r.doc_id, r.item_id): round(r.similarity, 9) for r in found})
    assert results[0] == results[1]
    assert results[0][0, 0] == results[0][0, 1] == round(50 / 60, 9)
    assert len(results[0]) == 6


def test_a_large_benchmark_costs_little_more_than_a_small_one():
    rng = random.Random(7)
    items = [(i, " ".join(words(rng, 40))) for i in range(10_000)]
    docs = pa.array([" ".join([*words(rng, 200), items[i % 200][1], *words(rng, 200)]) for i in range(300)])
    seconds, found = [], []
    for n in (200, 10_000):
        index = decontaminate.BenchmarkIndex(items[:n], (b"", b""), 5)
        begin = time.process_time()
        found.append(index.find(docs))
        seconds.append(time.process_time() - begin)
    assert found[0] == found[1] and [m[0]["item_id"] for m in found[0]] == [i % 200 for i in range(300)]
    assert seconds[1] < 3 * seconds[0] + 0.5
