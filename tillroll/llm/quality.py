"""Document quality by weak supervision: rules vote, their accuracies are learned, nothing is hand-weighted.

Each rule looks at one property of a text and votes good, votes bad or abstains. No rule decides
alone: expectation-maximisation over the votes of the whole corpus estimates how often each rule
votes bad on good documents and on those with each kind of defect, and how common these are. A
document's verdict is the posterior probability that it is good given its votes.

Only the number of documents per combination of votes leaves the cluster. There are at most
``3 ** len(RULES)`` combinations, whatever the size of the corpus.
"""

from __future__ import annotations

import functools
import math
import operator
import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.frames import map_texts, unused_prefix
from tillroll.llm.words import TextChunk, mix, sequence_hashes, text_chunks
from tillroll.sources import checkpoint_root, table_path

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
KEEP_PROBABILITY = 0.5
MOST_FALSE_ALARMS = 0.01

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stutters"]

# (rule, measured value, votes good up to, votes bad from); between the two it abstains.
RULES = [
    ("symbols", "100D * n_symbols / n_words", 1.0, 10.0),
    ("repeated passages", "100D * n_repeat_words / n_words", 5.0, 25.0),
    ("repeated lines", "100D * n_dup_lines / n_words", 0.1, 3.0),
    ("stutters", "100D * n_stutters / n_words", 2.0, 20.0),
    ("word length", "abs(word_chars / n_words - 5.5D)", 1.5, 5.0),
]


def repeated_words(chunk: TextChunk, window: int = REPEAT_WINDOW) -> np.ndarray:
    """Flags the words inside any ``window``-word run that its text holds at least twice."""
    words = chunk.word_hashes()
    covered = np.zeros(len(words) + 1, np.int64)
    runs = sequence_hashes(words, window)
    if len(runs):
        text = chunk.text_of_word()
        inside = np.flatnonzero(text[: len(runs)] == text[window - 1 :])
        keys = mix(runs[inside] + text[inside].astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        twice = np.zeros(len(keys), dtype=bool)
        twice[order[1:]] |= same
        twice[order[:-1]] |= same
        starts = inside[twice]
        np.add.at(covered, starts, 1)
        np.add.at(covered, starts + window, -1)
    return np.cumsum(covered[:-1]) > 0


def duplicate_lines(chunk: TextChunk) -> np.ndarray:
    """Per text, the lines with a word that repeat an earlier line of the text exactly."""
    starts, ends = chunk._runs(chunk.data != 10)
    words = np.zeros(len(chunk.data) + 1, np.int64)
    np.cumsum(chunk.in_word, out=words[1:])
    filled = words[ends] > words[starts]
    starts, ends = starts[filled], ends[filled]
    text = np.searchsorted(chunk.offsets, starts, "right") - 1
    keys = mix(chunk.span_hashes(starts, ends) + text.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    _, first = np.unique(keys, return_index=True)
    again = np.ones(len(keys), np.int64)
    again[first] = 0
    return np.bincount(text, weights=again, minlength=chunk.size).astype(np.int64)


def stutters(chunk: TextChunk) -> np.ndarray:
    """Flags the words that equal the word before them."""
    words, text = chunk.word_hashes(), chunk.text_of_word()
    flags = np.zeros(len(words), dtype=bool)
    flags[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    return flags


def measure(docs: DataFrame, text: str, keep: Sequence[str], prefix: str = "") -> DataFrame:
    """The columns ``keep`` of ``docs`` and the measures of each whole text, named after ``MEASURES``.

    ``prefix`` goes before the measures' names, for frames that have such columns already. A null
    text measures 0 everywhere.
    """
    is_symbol = np.zeros(256, dtype=bool)
    is_symbol[list(SYMBOLS.encode())] = True

    def measured(texts: pa.Array) -> list[pa.Array]:
        found = [np.zeros((len(MEASURES), 0), np.int64)]
        for chunk in text_chunks(texts):
            found.append(
                np.stack(
                    [
                        np.diff(chunk.bounds),
                        chunk.per_text(chunk.in_word & ((chunk.data & 0xC0) != 0x80)),
                        chunk.per_text(is_symbol[chunk.data]),
                        duplicate_lines(chunk),
                        chunk.words_per_text(repeated_words(chunk)),
                        chunk.words_per_text(stutters(chunk)),
                    ]
                )
            )
        return [pa.array(x) for x in np.concatenate(found, axis=1)]

    return map_texts(docs, text, keep, pa.schema([(prefix + m, pa.int64()) for m in MEASURES]), measured)


def _votes(prefix: str = "") -> list[Column]:
    """Each rule's vote: 1 good, -1 bad, 0 abstained. Nobody votes on a text without words."""
    votes = []
    for _, value, good, bad in RULES:
        measured = value
        for name in MEASURES:
            measured = re.sub(rf"\b{name}\b", f"`{prefix}{name}`", measured)
        x = F.expr(measured)
        votes.append(F.when(F.col(f"{prefix}n_words") == 0, 0).when(x <= good, 1).when(x >= bad, -1).otherwise(0))
    return votes


@dataclass(frozen=True)
class VoteModel:
    """What the votes are worth.

    A document is good or has a defect; there is one kind of defect for each rule, which that rule
    is the first to notice. ``shares`` has the share of good documents, then of each kind of
    defect. ``says_bad[c][j]`` is how often rule ``j`` votes bad on documents of kind ``c``, if it
    votes.
    """

    shares: tuple[float, ...]
    says_bad: tuple[tuple[float, ...], ...]

    def kinds(self, votes: np.ndarray) -> np.ndarray:
        """The probability of each kind for each row of votes."""
        bad = np.array(self.says_bad).T
        logs = np.log(self.shares) + (votes == -1) @ np.log(bad) + (votes == 1) @ np.log(1 - bad)
        likely = np.exp(logs - logs.max(axis=1, keepdims=True))
        return likely / likely.sum(axis=1, keepdims=True)

    def probability(self, votes: Sequence[Column]) -> Column:
        """Posterior probability that a document is good."""
        odds = []
        for c in range(1, len(self.shares)):
            log = F.lit(math.log(self.shares[c] / self.shares[0]))
            for vote, good, bad in zip(votes, self.says_bad[0], self.says_bad[c], strict=True):
                worth = F.when(vote == -1, math.log(bad / good)).when(vote == 1, math.log((1 - bad) / (1 - good)))
                log = log + worth.otherwise(0.0)
            odds.append(F.exp(log))
        return 1 / (1 + functools.reduce(operator.add, odds))


def fit_votes(votes: np.ndarray, counts: np.ndarray, rounds: int = 300) -> VoteModel:
    """Expectation-maximisation over vote combinations and how many documents cast each.

    It starts from a mostly good corpus, on which rules rarely vote bad, and from defects that
    their own rule mostly notices. Imagined documents that agree with this start, ten and a thousandth
    of the corpus for each defect and ten times as many good ones, keep every probability away from
    0 and 1. So a rule that never votes, or an empty corpus, leaves it as it was.

    Rules vote bad only on what hardly any good text shows. That they do so on at most
    ``MOST_FALSE_ALARMS`` of the good documents is taken as given, or else a common defect that no
    other rule sees would pass for normal.
    """
    m = votes.shape[1]
    start = np.vstack([np.full(m, MOST_FALSE_ALARMS / 5), np.where(np.eye(m) > 0, 0.9, 0.1)])
    start_shares = np.array([0.9, *[0.1 / m] * m])
    unit = 10 + 0.001 * counts.sum()
    imagined = unit * np.array([[10.0], *[[1.0]] * m])

    def model(shares: np.ndarray, says_bad: np.ndarray) -> VoteModel:
        return VoteModel(tuple(shares.tolist()), tuple(tuple(row) for row in says_bad.tolist()))

    shares, says_bad = start_shares, start
    for _ in range(rounds):
        of_kind = model(shares, says_bad).kinds(votes) * counts[:, None]
        before = says_bad
        says_bad = (of_kind.T @ (votes == -1) + start * imagined) / (of_kind.T @ (votes != 0) + imagined)
        says_bad[0] = np.minimum(says_bad[0], MOST_FALSE_ALARMS)
        shares = (of_kind.sum(axis=0) + start_shares * unit) / (counts.sum() + unit)
        if np.allclose(before, says_bad, atol=1e-6):
            break
    return model(shares, says_bad)


def learn(measured: DataFrame, prefix: str = "") -> VoteModel:
    """The vote model of a whole measured corpus."""
    names = [f"vote_{j}" for j in range(len(RULES))]
    votes = [v.alias(n) for v, n in zip(_votes(prefix), names, strict=True)]
    rows = measured.select(*votes).groupBy(*names).count().collect()
    table = np.array([tuple(r) for r in rows], dtype=np.int64).reshape(-1, len(RULES) + 1)
    return fit_votes(table[:, :-1], table[:, -1].astype(float))


def base_failed(prefix: str = "") -> Column:
    """Too short, or mostly repeated passages: out whatever the votes say."""
    n, repeated = F.col(f"{prefix}n_words"), F.col(f"{prefix}n_repeat_words")
    return (n < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * n)


def judge(measured: DataFrame, model: VoteModel) -> DataFrame:
    """``measured`` with ``base_failed``, ``good_probability`` and ``kept``."""
    return measured.withColumns({"base_failed": base_failed(), "good_probability": model.probability(_votes())}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("good_probability") >= KEEP_PROBABILITY)
    )


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs``, unchanged, whose text is probably good.

    The texts are measured twice, to learn and to judge, rather than stored in between. Documents
    without words go.
    """
    prefix = unused_prefix(docs)
    model = learn(measure(docs, text, [], prefix), prefix)
    kept = ~base_failed(prefix) & (model.probability(_votes(prefix)) >= KEEP_PROBABILITY)
    return measure(docs, text, docs.columns, prefix).where(kept).select(*docs.columns)


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures and the verdict of every document.

    One row per document: ``doc_id``, the measures of its whole text, ``base_failed``, ``kept``
    and ``good_probability``.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    checkpoint_root(spark)
    measured = measure(docs, "text", ["doc_id"]).checkpoint()
    return judge(measured, learn(measured)).select(
        "doc_id", *MEASURES[:-1], "base_failed", "kept", "good_probability", "n_stutters"
    )
