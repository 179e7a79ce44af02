"""Quality rules: measures against a plain version, votes on made-up and labelled documents."""

import random
import re
from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.conftest import data_dir
from tillroll.llm import quality
from tillroll.llm.words import text_chunks

SCHEMA = "doc_id long, text string, n_words string, kept string"


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen, covered, lines, again = {}, set(), set(), 0
    for i in range(len(words) - 7):
        seen.setdefault(tuple(words[i : i + 8]), []).append(i)
    for starts in seen.values():
        for i in starts if len(starts) > 1 else []:
            covered.update(range(i, i + 8))
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in lines
            lines.add(line)
    symbols = sum(c in quality.SYMBOLS for c in text or "")
    return len(words), sum(map(len, words)), symbols, again, len(covered), sum(a == b for a, b in pairwise(words))


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab é\n\t#|", max_size=60), max_size=5))
def test_measures_equal_a_plain_version(texts):
    import pyarrow as pa

    column = pa.array(texts, pa.string())
    chunks = list(text_chunks(column))
    repeated = np.concatenate([c.words_per_text(quality.repeated_words(c)) for c in chunks] or [[]])
    lines = np.concatenate([quality.duplicate_lines(c) for c in chunks] or [[]])
    assert [(a, b) for a, b in zip(lines, repeated, strict=True)] == [plain(t)[3:5] for t in texts]


def made_up(spark):
    rng = random.Random(4)
    prose = [" ".join("".join(rng.choices("aeinorst", k=rng.randint(2, 9))) for _ in range(80)) for _ in range(210)]
    good = prose[:200]
    symbols = [" ".join(f"{w}###" for w in g.split()) for g in prose[:20]]
    stutters = [" ".join(f"{w} {w} {w}" for w in g.split()) for g in prose[:10]]
    repeats = [(g[:90] + "\n") * 12 for g in prose[200:]]
    texts = good + symbols + stutters + repeats + [None, "", "too short", "x" * 100_000]
    return len(good), spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], SCHEMA)


def test_good_documents_stay_and_bad_ones_go(spark):
    n_good, docs = made_up(spark)
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(n_good))
    measured = quality.measure(docs, "text", ["doc_id"])
    for row, text in zip(measured.orderBy("doc_id").collect(), docs.orderBy("doc_id").collect(), strict=True):
        assert tuple(row)[1:] == plain(text.text)
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_votes_find_out_which_rules_are_right():
    rng = np.random.default_rng(3)
    kind = rng.choice(4, 20_000, p=[0.8, 0.1, 0.06, 0.04])
    says_bad = np.array([[0.005, 0.002, 0.01], [0.95, 0.02, 0.4], [0.1, 0.9, 0.02], [0.01, 0.3, 0.85]])
    votes = np.where(rng.random((20_000, 3)) < says_bad[kind], -1, 1) * (rng.random((20_000, 3)) < 0.95)
    rows, counts = np.unique(votes, axis=0, return_counts=True)
    model = quality.fit_votes(rows, counts.astype(float))
    assert abs(model.shares[0] - 0.8) < 0.03
    assert np.abs(np.diag(np.array(model.says_bad)[1:]) - np.diag(says_bad[1:])).max() < 0.12
    truth = quality.VoteModel((0.8, 0.1, 0.06, 0.04), tuple(map(tuple, says_bad)))
    right, best = (((m.kinds(votes)[:, 0] > 0.5) == (kind == 0)).mean() for m in (model, truth))
    assert right > best - 0.005


def test_verdicts_agree_with_labels_never_seen(spark):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null")
    judged = quality.quality_job(spark, folder).join(labels, "doc_id")
    n, right = judged.selectExpr("count(*)", "count_if(kept = (quality = 1))").first()
    assert right / n > 0.95
