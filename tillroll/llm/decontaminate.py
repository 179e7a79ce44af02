"""Find benchmark items inside documents, also where some of their words were changed.

A document is compared with an item through windows of the item's length. An item can only match a
window that shares a shingle with it, so an index from shingles to items and places says which windows
to compare with which items: those that put a shared shingle where the item has it, or up to ``SHIFT``
words off in case words were added or left out. What a document costs thus depends on the shingles
that it shares, not on the size of the benchmark.

Such a window gets a SimHash fingerprint of its shingles, in eight blocks. Fingerprints within
``RADIUS`` bits agree on one block but for ``BLOCK_BITS`` bits, since so few can't be spread over all.
Whatever passes both tests is verified by the exact weighted similarity of the shingles. A shingle weighs
less the more items hold it, so that common phrases of questions don't count as a match. Items with the
same words count once in this, and the whole benchmark counts, in however many passes its items are
looked for.
"""

from __future__ import annotations

import functools
import itertools
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.llm.frames import map_texts, unused_prefix
from tillroll.llm.words import SHINGLE_WORDS, TextChunk, sequence_hashes, text_chunks
from tillroll.sources import table_path

SIMILARITY = 0.8
BLOCKS, BLOCK_BITS = 8, 2
RADIUS = BLOCKS * (BLOCK_BITS + 1) - 1
SHIFT = 2
ITEMS_PER_PASS = 100_000
LEAST_WORDS = 5
WINDOWS_AT_ONCE = 2_000
HITS_AT_ONCE = 200_000

MATCH = pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int64())])


def _chunks(texts: pa.Array) -> Iterator[TextChunk]:
    """Texts in lower case (A-Z) and without ASCII punctuation."""
    return text_chunks(texts, lower=True, drop=string.punctuation.encode())


def fingerprints(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """SimHash of each row of shingle hashes: a bit is set if most of the weight has it set."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(*shingles.shape, 8), axis=2)
    most = 2 * np.einsum("ws,wsb->wb", weights, bits) > weights.sum(axis=1, keepdims=True)
    return np.packbits(most, axis=1)


HOLDERS = pa.schema([("item", pa.int64()), ("shingle", pa.int64())])


def shared_shingles(items: DataFrame) -> tuple[bytes, bytes]:
    """The shingles that several different items hold, sorted, and how many do; both as 64-bit numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _chunks(batch.column(0)):
                words = chunk.word_hashes()
                sets, sequences = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
                for a, b in itertools.pairwise(chunk.bounds.tolist()):
                    if b > a:
                        sets.append(np.unique(sequence_hashes(words[a:b], min(SHINGLE_WORDS, b - a))))
                        sequences.append(np.repeat(sequence_hashes(words[a:b], b - a), len(sets[-1])))
                columns = [pa.array(np.concatenate(v).view(np.int64)) for v in (sequences, sets)]
                yield pa.RecordBatch.from_arrays(columns, schema=HOLDERS)

    held = items.select("text").mapInArrow(run, from_arrow_schema(HOLDERS)).distinct()
    found = held.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").toArrow()
    shingles = found.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order].tobytes(), found.column("n").to_numpy()[order].astype(np.int64).tobytes()


class Places(NamedTuple):
    """Every shingle of some items, sorted, with its item and where it stands there."""

    shingle: np.ndarray
    item: np.ndarray
    at: np.ndarray


class BenchmarkIndex:
    """Items of a benchmark, ready to be looked for.

    ``shared`` has the shared shingles of the whole benchmark. An item of fewer words than a shingle
    is one shingle. Items of fewer than ``least_words`` words are never found.
    """

    def __init__(self, items: Sequence[tuple[int, str | None]], shared: tuple[bytes, bytes], least_words: int) -> None:
        self.shared, self.holders = np.frombuffer(shared[0], np.uint64), np.frombuffer(shared[1], np.int64)
        self.ids, lengths, self.shingles, prints = [], [], [], []
        ids = iter(items)
        for chunk in _chunks(pa.array([text for _, text in items], pa.string())):
            words = chunk.word_hashes()
            for a, b in itertools.pairwise(chunk.bounds.tolist()):
                item_id, _ = next(ids)
                if b - a < max(1, least_words):
                    continue
                shingles = sequence_hashes(words[a:b], min(SHINGLE_WORDS, b - a))
                self.ids.append(item_id)
                lengths.append(b - a)
                self.shingles.append(shingles)
                prints.append(fingerprints(shingles[None], self._weights(shingles)[None].astype(np.float32))[0])
        self.lengths = np.array(lengths, np.int64)
        self.prints = np.array(prints, np.uint8).reshape(-1, BLOCKS)
        self.places = {}
        for size in np.unique(np.minimum(self.lengths, SHINGLE_WORDS)).tolist():
            own = np.flatnonzero(np.minimum(self.lengths, SHINGLE_WORDS) == size)
            counts = [len(self.shingles[i]) for i in own]
            shingle = np.concatenate([self.shingles[i] for i in own])
            order = np.argsort(shingle, kind="stable")
            at = np.concatenate([np.arange(n) for n in counts])
            self.places[size] = Places(shingle[order], np.repeat(own, counts)[order], at[order])

    def _weights(self, shingles: np.ndarray) -> np.ndarray:
        """What each shingle weighs: 1, shared among the items that hold it."""
        weights = np.ones(len(shingles))
        if len(self.shared):
            at = np.minimum(np.searchsorted(self.shared, shingles), len(self.shared) - 1)
            found = self.shared[at] == shingles
            weights[found] = 1 / self.holders[at[found]]
        return weights

    def _windows(self, chunk: TextChunk, runs: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Item, first word and length of the windows that hold an item's shingle where the item has it."""
        places = self.places[size]
        low = np.searchsorted(places.shingle, runs)
        hits = np.flatnonzero(places.shingle[np.minimum(low, len(places.shingle) - 1)] == runs)
        end = chunk.bounds[np.searchsorted(chunk.bounds, hits, "right")]
        hits, end = hits[hits + size <= end], end[hits + size <= end]
        low, found = low[hits], np.searchsorted(places.shingle, runs[hits], "right") - low[hits]
        begin = chunk.bounds[np.searchsorted(chunk.bounds, hits, "right") - 1]
        part = np.cumsum(found) // HITS_AT_ONCE
        for k in np.unique(part):
            own = np.flatnonzero(part == k)
            hit = np.repeat(own, found[own])
            place = low[hit] + np.arange(len(hit)) - np.repeat(np.cumsum(found[own]) - found[own], found[own])
            item = places.item[place]
            length = np.minimum(self.lengths[item], end[hit] - begin[hit])
            first = (hits[hit] - places.at[place])[:, None] + np.arange(-SHIFT, SHIFT + 1)
            first = np.minimum(np.maximum(begin[hit][:, None], first), (end[hit] - length)[:, None])
            rows = np.stack([np.repeat(item, first.shape[1]), first.ravel(), np.repeat(length, first.shape[1])])
            yield tuple(np.unique(rows, axis=1))

    def _similarity(self, window: np.ndarray, item: np.ndarray) -> float:
        """That of the shingles of a window and of an item."""
        each, place = np.unique(np.concatenate([window, item]), return_inverse=True)
        weight = self._weights(each)
        counts = [np.bincount(p, minlength=len(each)) for p in (place[: len(window)], place[len(window) :])]
        return float((weight * np.minimum(*counts)).sum() / (weight * np.maximum(*counts)).sum())

    def find(self, texts: pa.Array) -> list[list[dict]]:
        """For each text the items found in it, each once, where it is most similar."""
        found: list[dict[int, dict]] = [{} for _ in range(len(texts))]
        for chunk in _chunks(texts):
            words = chunk.word_hashes()
            for size in self.places:
                runs = sequence_hashes(words, size)
                if not len(runs):
                    continue
                for item, first, length in self._windows(chunk, runs, size):
                    for n in np.unique(length).tolist():
                        own = np.flatnonzero(length == n)
                        for i in range(0, len(own), WINDOWS_AT_ONCE):
                            part = own[i : i + WINDOWS_AT_ONCE]
                            self._compare(chunk, runs, item[part], first[part], n - size + 1, found)
        return [sorted(matches.values(), key=lambda m: (m["item_id"] is None, m["item_id"])) for matches in found]

    def _compare(self, chunk: TextChunk, runs: np.ndarray, items: np.ndarray, firsts: np.ndarray, n: int, found: list) -> None:
        """Add to ``found`` the items that are in the windows of ``n`` shingles proposed for them."""
        firsts, window = np.unique(firsts, return_inverse=True)
        shingles = runs[firsts[:, None] + np.arange(n)]
        weights = self._weights(shingles.ravel()).astype(np.float32).reshape(shingles.shape)
        apart = np.bitwise_count(fingerprints(shingles, weights)[window] ^ self.prints[items])
        near = (apart.min(axis=1) <= BLOCK_BITS) & (apart.sum(axis=1) <= RADIUS)
        texts = np.searchsorted(chunk.bounds, firsts, "right") - 1
        for w, i in zip(window[near].tolist(), items[near].tolist(), strict=True):
            similarity = self._similarity(shingles[w], self.shingles[i])
            text = int(texts[w])
            best = found[chunk.first + text].get(i)
            if similarity >= SIMILARITY and (best is None or similarity > best["similarity"]):
                found[chunk.first + text][i] = {
                    "item_id": self.ids[i],
                    "similarity": similarity,
                    "first_word": int(firsts[w] - chunk.bounds[text]),
                }


@functools.lru_cache(maxsize=4)
def _index(items: tuple[tuple[int, str | None], ...], shared: tuple[bytes, bytes], least_words: int) -> BenchmarkIndex:
    return BenchmarkIndex(items, shared, least_words)


def _matches(docs: DataFrame, text: str, keep: Sequence[str], items: tuple, shared: tuple, name: str, least_words: int) -> DataFrame:
    def found(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(_index(items, shared, least_words).find(texts), pa.list_(MATCH))]

    return map_texts(docs, text, keep, pa.schema([(name, pa.list_(MATCH))]), found)


def with_matches(docs: DataFrame, items: DataFrame, name: str, text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with an array ``name`` of the benchmark items in each whole text.

    ``items`` has ``item_id, text``. Items of fewer than ``least_words`` words are not looked for: they
    would be found in any text. The others are looked for in passes of about ``ITEMS_PER_PASS``, so what a
    task holds of them is bounded, but for the shingles that items share. ``similarity`` is that of the
    best window, which begins at ``first_word``. A null text holds no item.
    """
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    shared = shared_shingles(items)
    columns, names, prefix = docs.columns, [], unused_prefix(docs)
    for i in range(passes):
        held = tuple((r.item_id, r.text) for r in items.where(part == i).select("item_id", "text").collect())
        names.append(f"{prefix}{name}_{i}")
        docs = _matches(docs, text, docs.columns, held, shared, names[-1], least_words)
    return docs.select(*columns, F.concat(*names).alias(name))


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    name = unused_prefix(docs) + "matches"
    return with_matches(docs, items, name, text).where(F.size(name) == 0).select(*docs.columns)


def contamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items: ``doc_id, item_id, similarity, first_word``."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    found = with_matches(docs, spark.read.parquet(table_path(data_dir, "benchmark")), "match")
    return found.select("doc_id", F.inline("match"))
