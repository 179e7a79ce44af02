"""Suffix tree scores: the baseline against counting, the tree on texts it has not learned from."""

import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from tests.conftest import data_dir
from tillroll.llm import suffix_tree
from tillroll.llm.words import text_chunks

SCHEMA = "doc_id long, text string, hash string, n string"


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({i: i + 32 for i in range(65, 91)})), None]


def key_of(word):
    if word is None:
        return np.array([suffix_tree.END])
    return next(text_chunks(pa.array([word]))).word_hashes()


def is_held_out(doc_id):
    return zlib.crc32(str("" if doc_id is None else doc_id).encode()) % 7 == 2


def test_baseline_equals_counting(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "FREQUENT_SHARE", 0.01)
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(150)]
    texts = [" ".join(rng.choices(vocabulary, weights=range(1, 151), k=rng.randrange(60))) for _ in range(80)]
    rows = [*enumerate([*texts, None, "", "The the THE", "x" * 50_000, texts[0]]), (None, "no id"), (3, "id again")]
    learned = Counter(t for i, text in rows if not is_held_out(i) for t in tokens(text))
    size = math.log10(learned.total() + len(learned) + 1)
    df = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA).repartition(3)
    found = suffix_tree.score_documents(df).collect()
    expected = []
    for i, text in rows:
        t = tokens(text)
        score = round(sum(math.log10(learned[w] + 1) - size for w in t), 6)
        expected.append((i or -1, is_held_out(i), len(t), sum(w in learned for w in t), learned.total(), score))
    assert sorted((r.doc_id or -1, *tuple(r)[1:5], round(r.base_score, 6)) for r in found) == sorted(expected)
    assert all(r.score < 0 for r in found)
    assert suffix_tree.score_documents(df.limit(0)).count() == 0


def plain_tree(texts):
    """The log10 probability of a text under the tree, by counting every sequence in dictionaries."""
    least, discount = suffix_tree.LEAST_COUNT, suffix_tree.DISCOUNT
    all_tokens = [tokens(t) for t in texts]
    counts = Counter(tuple(t[i : i + k]) for t in all_tokens for k in (1, 2, 3) for i in range(len(t) - k + 1))
    n = sum(map(len, all_tokens))
    size = n + sum(len(s) == 1 for s in counts) + 1
    following = {}
    for s, count in counts.items():
        if len(s) > 1 and count >= least:
            following.setdefault(s[:-1], {})[s[-1]] = (count - discount) / counts[s[:-1]]
    states = {}

    def probability(context, token):
        if not context:
            return (counts[(token,)] + 1) / size
        shorter = probability(context[1:], token)
        if context not in states:
            return shorter
        return states[context][0].get(token, states[context][1] * shorter)

    for context, after in sorted(following.items(), key=lambda x: len(x[0])):
        before = {t: probability(context[1:], t) for t in after}
        left = max(1 - sum(after.values()), 1e-12)
        rest = left / max(1 - sum(before.values()), 1e-12)
        gain = sum(counts[(*context, t)] * math.log(after[t] / before[t]) for t in after) + counts[context] * left * math.log(rest)
        if gain > len(after) * math.log(n) / 2:
            states[context] = after, rest

    def score(text):
        t = tokens(text)
        return sum(math.log10(probability(tuple(t[max(0, i - 2) : i]), t[i])) for i in range(len(t)))

    return score, states


def test_scores_equal_those_of_a_plain_tree(spark, monkeypatch):
    # Some rows of the tree are held by every task, others are joined.
    monkeypatch.setattr(suffix_tree, "FREQUENT_SHARE", 0.002)
    monkeypatch.setattr(suffix_tree, "TOKENS_AT_ONCE", 1000)
    rng = random.Random(12)
    texts = []
    for _ in range(400):
        words = [rng.choice("abcdefgh")]
        while len(words) < 60:  # what follows depends on the last two words, or on chance
            seed = f"{words[-2:]}{rng.randrange(3)}" if rng.random() < 0.8 else str(rng.random())
            words.append(random.Random(seed).choice("abcdefghijklmnop") + random.Random(seed + "x").choice("012"))
        texts.append(" ".join(words))
    score, states = plain_tree([t for i, t in enumerate(texts) if not is_held_out(i)])
    assert {len(s) for s in states} == {1, 2}
    found = suffix_tree.score_documents(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(3))
    for r in found.collect():
        assert math.isclose(r.score, score(texts[r.doc_id]), rel_tol=1e-6)


def test_probabilities_of_what_can_follow_add_up(spark):
    rng = random.Random(6)
    languages = [[f"{c}{i}" for i in range(12)] for c in "ab"]
    texts = [" ".join(rng.choices(rng.choice(languages), weights=range(12, 0, -1), k=50)) for _ in range(300)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    tree = suffix_tree.learn_tree(docs)
    rows = {r.key: r for r in tree.rows.collect()}
    assert sum(r.known and r.rest != 0 for r in rows.values()) > 10
    every = [*languages[0], *languages[1], "unseen", None]

    def part(column, *words):
        keys = [key_of(w) for w in words]
        while len(keys) > 1:
            keys = [suffix_tree.joined(a, b) for a, b in itertools.pairwise(keys)]
        row = rows.get(int(keys[0].view(np.int64)[0]))
        return row[column] if row else 0.0

    for a, b in [("a0", "a1"), ("a3", "a3"), ("b0", "a0"), ("b11", "b2"), ("unseen", "b1"), ("a1", "unseen")]:
        rest = part("rest", b) + part("rest", a, b) - tree.log_size
        total = sum(10 ** (rest + part("own", c) + part("own", b, c) + part("own", a, b, c)) for c in every)
        assert math.isclose(total, 1, rel_tol=1e-6)


def test_rare_words_directly_before_predict_what_follows_in_a_corpus_of_any_size(spark):
    rng = random.Random(3)
    filler = [" ".join(rng.choices("abcdefgh", k=3_000)) for _ in range(400)]
    pairs = [f"{rng.choice('abcdefgh')} ultima thule {rng.choice('abcdefgh')}" for _ in range(20)]
    tree = suffix_tree.learn_tree(spark.createDataFrame([(t,) for t in filler + pairs], "text string"))
    pair = suffix_tree.joined(key_of("ultima"), key_of("thule")).view(np.int64)[0]
    assert tree.tokens > 1_000_000
    assert tree.rows.where(f"key = {pair} and own > 3").count() == 1


def test_sequences_to_look_up_are_sent_together(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "FREQUENT_SHARE", 0.01)
    rng = random.Random(8)
    texts = [" ".join(f"w{rng.randrange(5_000)}" for _ in range(500)) for _ in range(200)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").coalesce(1)
    found = suffix_tree.score_documents(docs)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan()
    written = []

    def visit(node):
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return visit(node.executedPlan())
        if "QueryStage" in name:
            return visit(node.plan())
        if name == "Exchange":
            written.append((node.metrics().apply("shuffleRecordsWritten").value(), "doc_id" in node.output().toString()))
        for i in range(node.children().size()):
            visit(node.children().apply(i))

    visit(plan)
    # A row for each text and each part of the keys, not for each of 100,000 words.
    assert len(written) > 1
    assert all(n <= 200 + 16 for n, of_texts in written if of_texts)


def test_the_tree_predicts_unseen_documents_better_than_counts(spark):
    found = suffix_tree.scores_job(spark, data_dir("sf0.1")).where("held_out")
    n, by_tree, by_counts, better = found.selectExpr(
        "count(*)", "sum(score)", "sum(base_score)", "avg(int(score > base_score))"
    ).first()
    assert n > 1000 and by_tree > by_counts and better > 0.9
