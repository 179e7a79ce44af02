"""Score texts with a probabilistic suffix tree over words, learned from the corpus.

A word is predicted from the words directly before it. Such a context is a state of the tree only if
what follows it diverges from what follows the context that is one word shorter by more than chance
and the cost of the extra state. The longest state that the text ends with predicts the next word.
Words that it has no count of its own for share what the counted ones leave over, in the proportions
of the shorter state; the empty context counts all words.

The tree is a table with a row for each word and each sequence of words that matters. Its logarithms
are such that a text's score is a plain sum over the sequences in it, so that one lookup of each is
enough. The table grows with the corpus. Every task holds only its most frequent rows, and a bitmap
that rules out most sequences without a row. All others are looked up in parts of the table, many texts
together, in packed arrays.

Most sequences of a corpus occur once or twice and say nothing. So sequences are first counted by
hash slot, in packed arrays of a few bytes for each, and only those whose slot was met often enough
are counted by name.
"""

from __future__ import annotations

import contextlib
import functools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.llm.words import TextChunk, mix, text_chunks
from tillroll.sources import checkpoint_root, table_path

FOLDS, HELD_OUT_FOLD = 7, 2
DEPTH = 2
LEAST_COUNT = 5
DISCOUNT = 0.5
FREQUENT_SHARE = 5e-7
MOST_BITMAP_BITS = 30  # 128 MB
TOKENS_AT_ONCE = 4_000_000
END = mix(np.array([1], np.uint64))[0]


def joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The key of each sequence of words, from those of all its words but the last and all but the first."""
    return mix(first * np.uint64(0xD6E8FEB86659FD93) + second)


def sequences(chunk: TextChunk, depth: int = DEPTH) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """The text of each token, and by length the keys of the sequences and whether each lies in one text.

    A text's tokens are its words and its end. A sequence stands where its first token does.
    """
    keys = [np.insert(chunk.word_hashes(), chunk.bounds[1:], END)]
    texts = np.repeat(np.arange(chunk.size), np.diff(chunk.bounds) + 1)
    inside = [np.ones(len(texts), dtype=bool)]
    for k in range(1, depth + 1):
        keys.append(joined(keys[-1][:-1], keys[-1][1:]))
        inside.append(texts[: len(keys[-1])] == texts[k:])
    return texts, keys, inside


def bitmap_bits(tokens: int) -> int:
    """The size of a bitmap for the sequences of a corpus, as a power of two: a bit for each token, up to a limit."""
    return min(MOST_BITMAP_BITS, max(16, tokens.bit_length()))


def bitmap(keys: DataFrame, size: int) -> np.ndarray:
    """``2**size`` bits, of which those of all of the column ``key`` are set, and few others."""
    slot = F.shiftrightunsigned("key", 64 - size) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    bits = np.zeros((2**size >> 15, 4096), np.uint8)
    for row in parts.collect():
        bits[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return bits.reshape(-1)


def _may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slots = keys >> np.uint64(64 - (8 * len(bits)).bit_length() + 1)
    return (bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _packed(values: np.ndarray) -> bytes:
    """Values compressed: first bytes together, then second ones and so on, since those of one place are alike."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    out = pa.BufferOutputStream()
    with pa.CompressedOutputStream(out, "zstd") as stream:
        stream.write(planes)
    return out.getvalue().to_pybytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(pa.CompressedInputStream(pa.BufferReader(data), "zstd").read(), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).reshape(-1)


def _steps(ascending: np.ndarray) -> np.ndarray:
    """The first value and the differences from each to the next, which take fewer bytes; ``np.cumsum`` undoes it."""
    return np.diff(ascending, prepend=ascending.dtype.type(0))


def _held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning; one without an id isn't."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % FOLDS == HELD_OUT_FOLD


COUNTED = pa.schema([("context", pa.int64()), ("ending", pa.int64()), ("n", pa.int64())])
WORDS = pa.schema([("key", pa.int64()), ("n", pa.int64())])
SLOTS = pa.schema([("part", pa.int64()), ("slots", pa.binary())])


def _gathered(batches: Iterator[pa.RecordBatch], of: Callable[[TextChunk], np.ndarray]) -> Iterator[np.ndarray]:
    """What ``of`` says of all texts of a task, many chunks together."""
    held, size = [], 0
    for batch in batches:
        for chunk in text_chunks(batch.column(0), lower=True):
            held.append(of(chunk))
            size += len(held[-1])
            if size >= TOKENS_AT_ONCE:
                yield np.concatenate(held)
                held, size = [], 0
    if held:
        yield np.concatenate(held)


def _word_counts(docs: DataFrame) -> DataFrame:
    """``key, n``: every token to learn from and how often it occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _gathered(batches, lambda chunk: sequences(chunk, 0)[1][0]):
            keys, n = np.unique(tokens, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], schema=WORDS)

    return docs.select("text").mapInArrow(run, from_arrow_schema(WORDS)).groupBy("key").agg(F.sum("n").alias("n"))


def frequent_slots(docs: DataFrame, length: int, shorter: Broadcast, tokens: int) -> DataFrame:
    """``key`` of every hash slot that sequences of ``length`` + 1 tokens fall into ``LEAST_COUNT`` times or more.

    Both sequences that are one token shorter must be in the bitmap ``shorter``. A task sends the slots that it
    met, each ``LEAST_COUNT`` times at most, as packed steps from slot to slot. There is a slot for each 2**12 tokens or less.
    """
    part_bits = max(4, (tokens >> 20).bit_length())
    below = np.uint64(32 - part_bits)

    def of(chunk: TextChunk) -> np.ndarray:
        texts, keys, _ = sequences(chunk, length - 1)
        frequent = _may_hold(shorter.value, keys[-1])
        at = np.flatnonzero(frequent[:-1] & frequent[1:] & (texts[:-length] == texts[length:]))
        return joined(keys[-1][at], keys[-1][at + 1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys in _gathered(batches, of):
            slots, n = np.unique(keys >> below, return_counts=True)
            slots = np.repeat(slots, np.minimum(n, LEAST_COUNT))
            bounds = np.searchsorted(slots, np.arange(2**part_bits + 1, dtype=np.uint64) << np.uint64(32)).tolist()
            parts = [p for p in range(2**part_bits) if bounds[p] < bounds[p + 1]]
            packed = [_packed(_steps(slots[bounds[p] : bounds[p + 1]].astype(np.uint32))) for p in parts]
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int64()), pa.array(packed, pa.binary())], schema=SLOTS)

    def often(group: pa.Table) -> pa.Table:
        slots = np.concatenate([np.cumsum(_unpacked(s, np.uint32), dtype=np.uint32) for s in group.column("slots").to_pylist()])
        slots, n = np.unique(slots, return_counts=True)
        part = np.uint64(group.column("part")[0].as_py()) << np.uint64(32)
        return pa.table({"key": ((part + slots[n >= LEAST_COUNT]) << below).view(np.int64)})

    return docs.select("text").mapInArrow(run, from_arrow_schema(SLOTS)).groupBy("part").applyInArrow(often, "key long")


def _sequence_counts(docs: DataFrame, length: int, slots: Broadcast) -> DataFrame:
    """``key, context, ending, n`` of the sequences of ``length`` + 1 tokens that occur often enough.

    ``context`` is the sequence without its last token, ``ending`` without its first. The bitmap
    ``slots`` has those of all that can.
    """

    def of(chunk: TextChunk) -> np.ndarray:
        texts, keys, _ = sequences(chunk, length - 1)
        first, second = keys[-1][:-1], keys[-1][1:]
        at = np.flatnonzero(_may_hold(slots.value, joined(first, second)) & (texts[:-length] == texts[length:]))
        return np.stack([first[at], second[at]], axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in _gathered(batches, of):
            _, first, n = np.unique(joined(pairs[:, 0], pairs[:, 1]), return_index=True, return_counts=True)
            # Rows of one context compress well side by side.
            order = np.argsort(pairs[first, 0])
            first, n = first[order], n[order]
            columns = [pa.array(np.ascontiguousarray(pairs[first, i]).view(np.int64)) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n)], schema=COUNTED)

    def with_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            context, ending = (batch.column(i).to_numpy().view(np.uint64) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(joined(context, ending).view(np.int64)), *batch.columns], names=["key", *COUNTED.names])

    kind = from_arrow_schema(COUNTED)
    counts = docs.select("text").mapInArrow(run, kind).groupBy("context", "ending").agg(F.sum("n").alias("n"))
    keyed = from_arrow_schema(pa.schema([("key", pa.int64()), *COUNTED]))
    return counts.where(F.col("n") >= LEAST_COUNT).mapInArrow(with_key, keyed)


@dataclass
class SuffixTree:
    """The tree as a table ``key, n, known, own, rest``.

    The log10 probability of a token is the sum of ``own`` over the sequences that end with it and of
    ``rest`` over those that end before it, of up to ``DEPTH`` + 1 and ``DEPTH`` tokens, less
    ``log_size``. ``known`` is 1 for single tokens, whose ``own`` counts them, else 0. In ``parts`` a
    sequence may have several rows, which add up and share their ``n``.
    """

    parts: DataFrame
    tokens: int
    log_size: float

    @property
    def rows(self) -> DataFrame:
        """The tree with one row for each sequence."""
        return self.parts.groupBy("key").agg(F.max("n").alias("n"), *(F.sum(c).alias(c) for c in ("known", "own", "rest")))


@contextlib.contextmanager
def _shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Have Spark drop what a query shuffled when it ends; the counts of sequences take several times the tree."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def learn_tree(docs: DataFrame) -> SuffixTree:
    """The suffix tree of the column ``text`` of ``docs``."""
    words = _word_counts(docs).checkpoint()
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    log_size = math.log10(tokens + distinct + 1)
    own = F.log10(F.col("n") + 1)
    none = F.lit(0.0)
    # The sequences of one length, with the log10 probability of their last token after the others.
    level = words.where(F.col("n") >= LEAST_COUNT).select("key", "n", (own - log_size).alias("log_p"))
    found = []
    share, bits = docs.sparkSession.sparkContext.broadcast, bitmap_bits(tokens)
    for length in range(1, DEPTH + 1):
        shorter = share(bitmap(level, bits))
        slots = share(bitmap(frequent_slots(docs, length, shorter, tokens), bits))
        total = level.select(F.col("key").alias("context"), F.col("n").alias("total"))
        before = level.select(F.col("key").alias("ending"), F.col("log_p").alias("before"))
        counted = _sequence_counts(docs, length, slots).join(total, "context").join(before, "ending")
        counted = counted.drop("ending").checkpoint().withColumn("after", F.log10((F.col("n") - DISCOUNT) / F.col("total")))
        shorter.unpersist()
        slots.unpersist()
        states = counted.groupBy("context").agg(
            F.first("total").alias("total"),
            F.count("*").alias("size"),
            F.greatest(1 - F.sum(F.pow(F.lit(10.0), "after")), F.lit(1e-12)).alias("left"),
            F.greatest(1 - F.sum(F.pow(F.lit(10.0), "before")), F.lit(1e-12)).alias("left_before"),
            F.sum(F.col("n") * (F.col("after") - F.col("before"))).alias("gain"),
        )
        states = states.withColumn("rest", F.log10(F.col("left") / F.col("left_before")))
        gain = (F.col("gain") + F.col("total") * F.col("left") * F.col("rest")) * math.log(10)
        states = states.where(gain > F.col("size") * (math.log(max(2, tokens)) / 2)).select("context", "total", "rest")
        chosen = counted.join(states.select("context", "rest"), "context", "left")
        log_p = F.when(F.col("rest").isNotNull(), F.col("after")).otherwise(F.col("before"))
        level = chosen.select("key", "n", log_p.alias("log_p"))
        told = (F.col("after") - F.col("rest") - F.col("before")).alias("own")
        found.append(chosen.where("rest is not null").select("key", "n", told, none.alias("rest")))
        found.append(states.select(F.col("context").alias("key"), F.col("total").alias("n"), none.alias("own"), "rest"))
    longer = functools.reduce(DataFrame.union, found).checkpoint()
    parts = words.select("key", "n", F.lit(1).alias("known"), own.alias("own"), none.alias("rest"))
    return SuffixTree(parts.union(longer.select("key", "n", F.lit(0), "own", "rest")), tokens, log_size)


PACKS = pa.schema(
    [
        ("part", pa.int64()),
        ("pack", pa.int64()),
        ("at", pa.int64()),
        ("n_tokens", pa.int64()),
        ("n_known", pa.float64()),
        ("base", pa.float64()),
        ("score", pa.float64()),
        ("keys", pa.binary()),
        ("texts", pa.binary()),
        ("times", pa.binary()),
        ("scores", pa.binary()),
        ("words", pa.binary()),
    ]
)
SCORED = ["n_tokens", "n_known", "base", "score"]
ANSWERED = ["doc_id", "pack", "at", *SCORED, "texts", "scores", "words"]


def _short(keys: np.ndarray, part_bits: int) -> np.ndarray:
    """The 48 bits of each key that follow those naming its part."""
    return (keys << np.uint64(part_bits)) >> np.uint64(16)


def _table(names: list[str], columns: dict[str, object], size: int, like: pa.Schema) -> pa.Table:
    """``columns`` in the order of ``names``, with nulls for those that are missing."""
    return pa.table({c: pa.array(columns[c], like.field(c).type) if c in columns else pa.nulls(size, like.field(c).type) for c in names})


def _look_up(docs: DataFrame, frequent: DataFrame, others: DataFrame, size: int, part_bits: int) -> DataFrame:
    """What the ``frequent`` parts of the tree say of each text, and for which sequences to ask the ``others``.

    Neighbouring texts make a ``pack``. It has a row for each text, with ``doc_id`` and its place ``at``,
    and one for each ``part`` of the keys, with all sequences to look up there, in order of their keys.
    """
    held = frequent.select("key", "known", "own", "rest").toArrow()
    keys, at = np.unique(held.column("key").to_numpy().view(np.uint64), return_inverse=True)
    known, own, rest = (np.bincount(at, held.column(c).to_numpy(), len(keys)) for c in ("known", "own", "rest"))
    counted = np.bincount(at, held.column("known").to_numpy() * held.column("own").to_numpy(), len(keys))
    shared = docs.sparkSession.sparkContext.broadcast((keys, known.astype(bool), counted, own + rest, bitmap(others, size)))

    def of(chunk: TextChunk) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        held, known, counted, value, bits = shared.value
        texts, keys, inside = sequences(chunk)
        n_known, base, score = (np.zeros(chunk.size) for _ in range(3))
        rare, whose = [], []
        for key, valid in zip(keys, inside, strict=True):
            key, text = key[valid], texts[: len(key)][valid]
            at = np.minimum(np.searchsorted(held, key), max(0, len(held) - 1))
            found = held[at] == key if len(held) else np.zeros(len(key), dtype=bool)
            at, by = at[found], text[found]
            if len(at):
                n_known += np.bincount(by, weights=known[at], minlength=chunk.size)
                base += np.bincount(by, weights=counted[at], minlength=chunk.size)
                score += np.bincount(by, weights=value[at], minlength=chunk.size)
            other = np.flatnonzero(~found)
            other = other[_may_hold(bits, key[other])]
            rare.append(key[other])
            whose.append(text[other].astype(np.uint32))
        return [np.bincount(texts, minlength=chunk.size), n_known, base, score], np.concatenate(rare), np.concatenate(whose)

    def asked(pack: int, rare: np.ndarray, whose: np.ndarray) -> dict[str, list]:
        # A key's texts are in order already, since all its sequences are of one length.
        order = np.argsort(rare, kind="stable")
        rare, whose = rare[order], whose[order]
        new = np.ones(len(rare), dtype=bool)
        new[1:] = (rare[1:] != rare[:-1]) | (whose[1:] != whose[:-1])
        first = np.flatnonzero(new)
        times = np.diff(np.append(first, len(rare))).astype(np.uint32)
        rare, whose = rare[first], whose[first]
        bounds = np.append(np.searchsorted(rare, np.arange(2**part_bits, dtype=np.uint64) << np.uint64(64 - part_bits)), len(rare)).tolist()
        parts = [p for p in range(2**part_bits) if bounds[p] < bounds[p + 1]]
        short = _short(rare, part_bits)
        return {
            "part": parts,
            "pack": [pack] * len(parts),
            "keys": [_packed(_steps(short[bounds[p] : bounds[p + 1]])) for p in parts],
            "texts": [_packed(whose[bounds[p] : bounds[p + 1]]) for p in parts],
            "times": [_packed(times[bounds[p] : bounds[p + 1]]) for p in parts],
        }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack, texts, rare, whose, size = None, 0, [], [], 0
        for batch in batches:
            like = PACKS.append(batch.schema.field("doc_id"))
            for chunk in text_chunks(batch.column(0), lower=True):
                row, doc_id = (c.slice(chunk.first, chunk.size) for c in batch.columns[1:])
                pack = row[0].as_py() if pack is None else pack
                values, keys, by = of(chunk)
                at = np.arange(texts, texts + chunk.size)
                part = mix(row.to_numpy().view(np.uint64)) >> np.uint64(64 - part_bits)
                columns = {"doc_id": doc_id, "part": part.view(np.int64), "pack": np.full(chunk.size, pack), "at": at}
                yield from _table(["doc_id", *PACKS.names], {**columns, **dict(zip(SCORED, values, strict=True))}, chunk.size, like).to_batches()
                rare.append(keys)
                whose.append(by + np.uint32(texts))
                texts += chunk.size
                size += chunk.size + len(keys)
                if size >= TOKENS_AT_ONCE:
                    found = asked(pack, np.concatenate(rare), np.concatenate(whose))
                    yield from _table(["doc_id", *PACKS.names], found, len(found["part"]), like).to_batches()
                    pack, texts, rare, whose, size = None, 0, [], [], 0
        if rare:
            found = asked(pack, np.concatenate(rare), np.concatenate(whose))
            yield from _table(["doc_id", *PACKS.names], found, len(found["part"]), like).to_batches()

    rows = docs.select("text", F.monotonically_increasing_id().alias("row"), "doc_id")
    return rows.mapInArrow(run, T.StructType([rows.schema["doc_id"], *from_arrow_schema(PACKS).fields]))


def _answered(asked: DataFrame, others: DataFrame, part_bits: int) -> DataFrame:
    """``doc_id`` and ``SCORED`` of each text, with what the ``others`` say of the sequences ``asked`` for."""

    def answer(asked: pa.Table, tree: pa.Table) -> pa.Table:
        texts = asked.filter(asked.column("keys").is_null())
        keys, at = np.unique(_short(tree.column("key").to_numpy().view(np.uint64), part_bits), return_inverse=True)
        known, own, rest = (np.bincount(at, tree.column(c).to_numpy(), len(keys)) for c in ("known", "own", "rest"))
        counts = np.bincount(at, tree.column("known").to_numpy() * tree.column("n").to_numpy(), len(keys))
        rows = asked.filter(asked.column("keys").is_valid()).select(["pack", "keys", "texts", "times"])
        found = {c: [] for c in ("pack", "texts", "scores", "words")}
        for pack, *packed in zip(*(c.to_pylist() for c in rows.columns), strict=True):
            steps, text, times = map(_unpacked, packed, (np.uint64, np.uint32, np.uint32))
            key = np.cumsum(steps)
            at = np.minimum(np.searchsorted(keys, key), max(0, len(keys) - 1))
            hit = np.flatnonzero(keys[at] == key) if len(keys) else at[:0]
            at, text, times = at[hit], text[hit], times[hit]
            scores = np.bincount(text, times * (own + rest)[at])
            whose = np.flatnonzero(np.bincount(text))
            # Words are sent by their counts, which take a byte or so, not by the logarithms of these.
            words = np.flatnonzero(known[at])
            words = words[np.argsort(text[words], kind="stable")]
            said = np.concatenate([_steps(text[words]), times[words], counts[at[words]].astype(np.uint32)])
            found["pack"].append(pack)
            found["texts"].append(_packed(_steps(whose.astype(np.uint32))))
            found["scores"].append(_packed(scores[whose]))
            found["words"].append(_packed(said))
        return pa.concat_tables([texts, _table(texts.column_names, found, len(found["pack"]), texts.schema)]).select(ANSWERED)

    def total(pack: pa.Table) -> pa.Table:
        texts = pack.filter(pack.column("texts").is_null()).sort_by("at")
        n_known, base, score = (texts.column(c).to_numpy().copy() for c in SCORED[1:])
        said = pack.filter(pack.column("texts").is_valid()).select(["texts", "scores", "words"])
        for packed in zip(*(c.to_pylist() for c in said.columns), strict=True):
            steps, scores, words = map(_unpacked, packed, (np.uint32, np.float64, np.uint32))
            score[np.cumsum(steps)] += scores
            steps, times, counts = words.reshape(3, -1)
            n_known += np.bincount(np.cumsum(steps), times, len(n_known))
            base += np.bincount(np.cumsum(steps), times * np.log10(counts + 1.0), len(base))
        return pa.table([texts.column("doc_id"), texts.column("n_tokens"), *map(pa.array, (n_known, base, score))], names=["doc_id", *SCORED])

    tree = others.select(F.shiftrightunsigned("key", 64 - part_bits).alias("part"), "key", "n", "known", "own", "rest")
    answers = asked.groupBy("part").cogroup(tree.groupBy("part")).applyInArrow(answer, asked.select(*ANSWERED).schema)
    return answers.groupBy("pack").applyInArrow(total, asked.select("doc_id", *SCORED).schema)


def score_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text by the frequency of its words and by the suffix tree.

    A text's tokens are its words (A-Z lower-cased) and one end. Learning leaves out the documents
    whose id falls in a held-out fold. Returns ``doc_id, held_out, n_tokens, n_known`` (tokens seen
    in learning), ``train_tokens``, ``base_score`` (log10, each count plus one, all unseen words
    being one more) and ``score``, the tree's log10 probability of the text. A null text is just
    an end.
    """
    checkpoint_root(docs.sparkSession)
    key = F.col(f"`{doc_id}`")
    docs = docs.select(key.alias("doc_id"), F.col(f"`{text}`").alias("text"))
    learned = docs.where(~_held_out(F.col("doc_id")))
    with _shuffles_dropped(docs.sparkSession):
        tree = learn_tree(learned)
    frequent = F.col("n") > FREQUENT_SHARE * tree.tokens
    others = tree.parts.where(~frequent)
    part_bits = max(4, (tree.tokens >> 22).bit_length())
    asked = _look_up(docs, tree.parts.where(frequent), others, bitmap_bits(tree.tokens), part_bits)
    texts = _answered(asked, others, part_bits)
    size = F.col("n_tokens") * tree.log_size
    return texts.select(
        "doc_id",
        _held_out(F.col("doc_id")).alias("held_out"),
        "n_tokens",
        F.col("n_known").cast("long").alias("n_known"),
        F.lit(tree.tokens).cast("long").alias("train_tokens"),
        (F.col("base") - size).alias("base_score"),
        (F.col("score") - size).alias("score"),
    )


def scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scores of every document."""
    return score_documents(spark.read.parquet(table_path(data_dir, "documents")))
