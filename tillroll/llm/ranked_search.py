"""Find the documents that match short texts best, ranked by the words that they share.

Each task indexes its documents by the words of the queries and answers the queries one term at a
time, the rarest first. A document that holds a term gets an accumulator, unless the terms that are
left can't lift it to the score that the best documents have already. From then on only documents
with an accumulator are updated, which makes their scores exact. The best of each task then compete
for the final ranking.

Scores are whole numbers, so the ranking doesn't depend on how the documents are divided.
"""

from __future__ import annotations

import functools
import math
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.window import Window

from tillroll.llm.words import TERM, text_chunks
from tillroll.sources import checkpoint_root, table_path

BEST = 20
QUERIES_PER_PASS = 10_000
POSTINGS_AT_ONCE = 3_000_000
DOCUMENTS_AT_ONCE = 50_000


def _query_terms(queries: list[str | None]) -> tuple[np.ndarray, list[Counter]]:
    """The distinct terms of all queries, sorted, and how often each query has which of them."""
    found = []
    for chunk in text_chunks(pa.array(queries, pa.string()), lower=True, word=TERM):
        words = chunk.word_hashes()
        found += [Counter(words[a:b].tolist()) for a, b in pairwise(chunk.bounds.tolist())]
    return np.array(sorted(set().union(*found)), np.uint64), found


STATISTICS = pa.schema([("term", pa.int64()), ("documents", pa.int64()), ("terms", pa.int64())])


def corpus_statistics(docs: DataFrame, terms: Broadcast) -> tuple[int, int, np.ndarray]:
    """How many documents have a term, how many terms they have in all, and how many have each of ``terms``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = terms.value
        holders, documents, total = np.zeros(len(known), np.int64), 0, 0
        for batch in batches:
            for chunk in text_chunks(batch.column(0), lower=True, word=TERM):
                sizes = np.diff(chunk.bounds)
                documents, total = documents + int((sizes > 0).sum()), total + int(sizes.sum())
                term, doc = _known(chunk, known)
                holders += np.bincount(np.unique(term * chunk.size + doc) // chunk.size, minlength=len(known))
        at = np.flatnonzero(holders)
        columns = [np.append(at, -1), np.append(holders[at], documents), np.append(np.zeros(len(at), np.int64), total)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=STATISTICS)

    found = docs.select("text").mapInArrow(run, from_arrow_schema(STATISTICS)).groupBy("term").agg(F.sum("documents"), F.sum("terms"))
    counts = {term: (documents, total) for term, documents, total in found.collect()}
    documents, total = counts.pop(-1, (0, 0))
    holders = np.zeros(len(terms.value), np.int64)
    for term, (n, _) in counts.items():
        holders[term] = n
    return documents, total, holders


def _known(chunk, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place in ``known`` and text of every word of a chunk that is among them."""
    if not len(known):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    words = chunk.word_hashes()
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    found = known[at] == words
    return at[found], chunk.text_of_word()[found]


class TermIndex:
    """What some documents score for each term; the documents are numbered as they come first on equal scores."""

    def __init__(self, documents: int, term: np.ndarray, doc: np.ndarray, score: np.ndarray, terms: int) -> None:
        order = np.lexsort((doc, term))
        self.documents, self.doc, self.score = documents, doc[order], score[order]
        self.bounds = np.searchsorted(term[order], np.arange(terms + 1))
        self.most = np.zeros(terms, np.int64)
        np.maximum.at(self.most, term, score)

    def best(self, query: list[tuple[int, int]], k: int = BEST) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` documents with the highest scores above 0, best first, and their scores.

        ``query`` has its terms, the rarest first, and how often it has them.
        """
        total = np.zeros(self.documents, np.int64)
        held = np.zeros(self.documents, bool)
        left = sum(int(self.most[term]) * n for term, n in query)
        adding = True
        for term, n in query:
            docs = self.doc[self.bounds[term] : self.bounds[term + 1]]
            gain = self.score[self.bounds[term] : self.bounds[term + 1]] * n
            if adding:
                # Scores only grow, so no document that starts now can overtake the k-th of the best so far.
                adding = left >= kth_largest(total, k)
            if adding:
                held[docs] = True
            else:
                kept = held[docs]
                docs, gain = docs[kept], gain[kept]
            total[docs] += gain
            left -= int(self.most[term]) * n
        scored = np.flatnonzero(total >= max(1, kth_largest(total, k)))
        scored = scored[np.lexsort((scored, -total[scored]))][:k]
        return scored, total[scored]


def kth_largest(values: np.ndarray, k: int) -> int:
    """The k-th largest value, or 0 if there are fewer."""
    return int(np.partition(values, len(values) - k)[len(values) - k]) if len(values) >= k else 0


RESULT = pa.schema([("query", pa.int64()), ("score", pa.int64())])


def _search(docs: DataFrame, queries: list[str | None]) -> DataFrame:
    """``query`` (its place), ``doc_id`` and ``score``: the best documents of every task for each query."""
    known, counts = _query_terms(queries)
    share = docs.sparkSession.sparkContext.broadcast
    terms = share(known)
    documents, total, holders = corpus_statistics(docs, terms)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    place = {t: i for i, t in enumerate(known.tolist())}
    ordered = [sorted(((place[t], n) for t, n in c.items() if holders[place[t]]), key=lambda x: holders[x[0]]) for c in counts]
    shared = share((weights, ordered))

    def answers(ids: list[pa.Array], parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        weights, ordered = shared.value
        doc_ids = pa.chunked_array(ids).combine_chunks()
        by_id = pc.array_sort_indices(doc_ids).to_numpy()  # nulls come last
        rank = np.empty(len(by_id), np.int64)
        rank[by_id] = np.arange(len(by_id))
        term, doc, score = (np.concatenate(c) for c in zip(*parts, strict=True))
        index = TermIndex(len(rank), term, rank[doc], score, len(weights))
        found = [index.best(query) for query in ordered]
        query = np.repeat(np.arange(len(found)), np.array([len(d) for d, _ in found], np.int64))
        best, scores = (np.concatenate([np.zeros(0, np.int64), *(f[i] for f in found)]) for i in (0, 1))
        return pa.RecordBatch.from_arrays([doc_ids.take(pa.array(by_id[best])), pa.array(query), pa.array(scores)], names=["doc_id", *RESULT.names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, _ = shared.value
        ids, parts, size, postings = [], [], 0, 0
        for batch in batches:
            for chunk in text_chunks(batch.column(0), lower=True, word=TERM):
                term, doc = _known(chunk, terms.value)
                pairs, times = np.unique(term * chunk.size + doc, return_counts=True)
                term, doc = pairs // chunk.size, pairs % chunk.size
                length = 75 + 25 * np.diff(chunk.bounds) * documents // max(1, total)
                score = weights[term] * (1_000_000_000 * times // (1000 * times + 12 * length[doc]))
                ids.append(batch.column(1).slice(chunk.first, chunk.size))
                parts.append((term, doc + size, score))
                size, postings = size + chunk.size, postings + len(term)
                if postings >= POSTINGS_AT_ONCE or size >= DOCUMENTS_AT_ONCE:
                    yield answers(ids, parts)
                    ids, parts, size, postings = [], [], 0, 0
        if size:
            yield answers(ids, parts)

    kind = T.StructType([docs.schema["doc_id"], *from_arrow_schema(RESULT).fields])
    return docs.select("text", "doc_id").mapInArrow(run, kind)


def rank_documents(docs: DataFrame, queries: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The ``BEST`` documents for each row of ``queries`` (``item_id, text``): ``item_id, rank, doc_id, score``.

    Terms are runs of letters and digits (A-Z lower-cased) and of characters beyond ASCII. A term
    counts by how few documents hold it, and in a document by how often it occurs there, less in long
    ones; one that a query repeats counts again. Equal scores go by ``doc_id``, null last. Documents
    that share no term that tells anything have score 0 and are left out. Repeated documents are
    ranked each, repeated queries answered once. Queries go through the documents in passes of
    ``QUERIES_PER_PASS``, which bounds what a task holds of them.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    asked = queries.select("item_id", "text").distinct().checkpoint()
    passes = max(1, -(-asked.count() // QUERIES_PER_PASS))
    found = []
    for i in range(passes):
        held = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).collect()
        names = docs.sparkSession.createDataFrame(
            [(j, row.item_id) for j, row in enumerate(held)], T.StructType([T.StructField("query", T.LongType()), asked.schema["item_id"]])
        )
        first = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        best = _search(docs, [row.text for row in held]).withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= BEST)
        found.append(best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return functools.reduce(DataFrame.union, found)


def search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best documents for each item of the benchmark."""
    return rank_documents(
        spark.read.parquet(table_path(data_dir, "documents")), spark.read.parquet(table_path(data_dir, "benchmark"))
    )
