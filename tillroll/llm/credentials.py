"""Find and redact secrets in texts: known shapes, and strings that look random.

Known shapes are assignments to words like ``password``, access keys and long hexadecimal
strings. Beyond these, every long run of key characters is a candidate. A window slides over it,
and keeps the Shannon entropy of the characters inside: from one window to the next, only the counts of
the character that leaves and of the one that enters change it. A candidate is a secret if a window reaches the entropy that its
character class calls for, unless it is on the allow-list of harmless shapes.

Everything is a column expression, evaluated where the text lies. Long texts are searched in parts that
end where no secret can go on, so twice the text takes twice the time, however many secrets it holds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.frames import unused_prefix
from tillroll.sources import table_path

# (kind, pattern, least length, group whose length counts); a later match starts after an earlier one.
KNOWN = [
    (
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        2,
    ),
    ("access", r"AKIA[A-Z0-9]+", 16, 0),
    ("hex", r"[0-9a-f]{32,}", 32, 0),
]

WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}+"

# (class, pattern of the whole candidate, least entropy of a window in bits); the first that fits counts.
CLASSES = [
    ("hexadecimal", r"^(?:[0-9a-f]+|[0-9A-F]+)$", 3.0),
    ("letters of one case", r"^(?:[a-z+/_=-]+|[A-Z+/_=-]+)$", 3.9),
    ("mixed", r"", 3.7),
]

# Harmless candidates: numbers, UUIDs, paths or names made of words, and runs of the alphabet.
ALLOWED = (
    r"^[0-9+/_=-]+$"
    r"|^[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"
    r"|^[/_-]*(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]{1,4})(?:[/_-]+(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]{1,4}))+[/_-]*$"
    r"|(?i:abcdefghij|0123456789)"
)

# What stands beside a known secret in one candidate and is no part of any: words and numbers, each set
# off by a separator from the next and from the secret, which is written as "|" here.
_WORD = r"(?:[A-Z]?[a-z]{1,19}(?:[A-Z][a-z]{2,19})*|[A-Z]{1,19}|[0-9]{1,4})"
BESIDE = rf"^(?:\|?[+/_=-]+)?(?:{_WORD}(?:[+/_=-]+{_WORD})*)?(?:[+/_=-]+\|?)?$|^\|[+/_=-]\|$"

# Parts of a text: at least so many characters, up to the next blank that isn't beside ":" or "=" or another
# blank, or up to a line's end. No secret goes on beyond either.
PART_CHARS = 1000
PART = rf"(?s).{{{PART_CHARS},}}?(?:(?<=\n)|(?<=[^\x20:=]\x20)(?![\x20:=]))|.+"

REDACTED = "[SECRET]"
SPAN = "struct<kind:string,start:int,end:int>"


def _spans(text: Column, kind: str, pattern: str, accept: Column | None = None) -> Column:
    """Where ``pattern`` matches: the pieces between the matches and the matches add up to positions.

    ``accept`` is an array with a flag for each match; the others are left out.
    """
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    sizes = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length)
    accept = accept if accept is not None else F.transform(sizes, lambda _: F.lit(True))
    steps = F.arrays_zip(F.slice(gaps, 1, F.size(sizes)).alias("gap"), sizes.alias("size"), accept.alias("ok"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))

    def step(acc: Column, x: Column) -> Column:
        begin = acc["at"] + x["gap"]
        end = begin + x["size"]
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"))
        found = F.when(x["ok"], F.concat(acc["found"], F.array(span))).otherwise(acc["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    none = F.array().cast(f"array<{SPAN}>")
    return F.when(text.rlike(pattern), F.aggregate(steps, start, step, lambda acc: acc["found"])).otherwise(none)


def known_spans(text: Column, kind: str, pattern: str, least: int, group: int) -> Column:
    """Spans of one known kind whose group has at least ``least`` characters."""
    groups = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    return _spans(text, kind, pattern, F.transform(groups, lambda g: F.length(g) >= least))


def window_entropy(candidate: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of ``window`` neighbouring characters of a string.

    The entropy of a window is ``log2(window) - sum(n * log2(n)) / window`` over its characters'
    counts ``n``. From one window to the next only two counts change, and with them the sum.
    """

    def weight(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n)).otherwise(0.0)

    def count(chars: Column, c: Column) -> Column:
        return F.size(F.filter(chars, lambda x: x == c))

    def walk(chars: Column) -> Column:
        first = F.slice(chars, 1, window)
        total = F.aggregate(F.array_distinct(first), F.lit(0.0), lambda s, c: s + weight(count(first, c)))

        def step(acc: Column, i: Column) -> Column:
            kept = F.slice(chars, i + 1, window - 1)
            leaves, enters = count(kept, F.get(chars, i - 1)), count(kept, F.get(chars, i + window - 1))
            now = acc["sum"] - weight(leaves + 1) + weight(leaves) - weight(enters) + weight(enters + 1)
            return F.struct(now.alias("sum"), F.least(acc["least"], now).alias("least"))

        moves = F.when(F.size(chars) > window, F.sequence(F.lit(1), F.size(chars) - window)).otherwise(
            F.array().cast("array<int>")
        )
        begin = F.struct(total.alias("sum"), total.alias("least"))
        return F.log2(F.lit(float(window))) - F.aggregate(moves, begin, step, lambda acc: acc["least"]) / window

    return F.element_at(F.transform(F.array(F.split(candidate, "")), walk), 1)


def looks_random(candidate: Column) -> Column:
    """Whether a candidate has a window as mixed as its character class calls for, and isn't allowed."""
    least = F.lit(CLASSES[-1][2])
    for _, pattern, entropy in reversed(CLASSES[:-1]):
        least = F.when(candidate.rlike(pattern), entropy).otherwise(least)
    return ~candidate.rlike(ALLOWED) & (window_entropy(candidate) >= least)


def random_spans(text: Column) -> Column:
    """Spans of the candidates that look random."""
    candidates = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    return _spans(text, "random", CANDIDATE, F.transform(candidates, looks_random))


def _uncovered(text: Column, span: Column, known: Column) -> Column:
    """The parts of a random span that no known span covers, without harmless words beside those.

    Words that run into an assignment are the beginning of its name.
    """
    over = F.array_sort(F.filter(known, lambda k: (k["start"] < span["end"]) & (span["start"] < k["end"])))
    last = F.struct(span["end"].alias("start"), span["end"].alias("end"), F.lit("").alias("kind"))
    begin = F.struct(span["start"].alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))

    def step(acc: Column, k: Column) -> Column:
        before = F.when(acc["at"] > span["start"], "|").otherwise("")
        after = F.when(k["kind"].isin("", "assign"), "").otherwise("|")
        part = F.concat(before, F.substring(text, acc["at"] + 1, k["start"] - acc["at"]), after)
        new = F.struct(span["kind"].alias("kind"), acc["at"].alias("start"), k["start"].alias("end"))
        secret = (k["start"] > acc["at"]) & ~part.rlike(BESIDE)
        found = F.when(secret, F.concat(acc["found"], F.array(new))).otherwise(acc["found"])
        return F.struct(F.greatest(acc["at"], k["end"]).alias("at"), found.alias("found"))

    parts = F.aggregate(F.concat(over, F.array(last)), begin, step, lambda acc: acc["found"])
    return F.when(F.size(over) > 0, parts).otherwise(F.array(span))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _spans_of_part(part: Column) -> Column:
    """The spans of each known kind and the added ones, by position in the part."""
    known = {kind: known_spans(part, kind, *rest) for kind, *rest in KNOWN}
    found = F.struct(*(spans.alias(kind) for kind, spans in known.items()), random_spans(part).alias("random"))

    def added(found: Column) -> Column:
        # Starts come first, so that the spans sort by them.
        by_start = (
            F.transform(found[k], lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))) for k in known
        )
        beside = _let(F.concat(*by_start), lambda k: F.flatten(F.transform(found["random"], lambda r: _uncovered(part, r, k))))
        random = F.when(F.size(found["random"]) > 0, beside).otherwise(found["random"])
        return F.struct(*(found[k].alias(k) for k in known), random.alias("random"), F.length(part).alias("length"))

    return _let(found, added)


def _parts(text: Column) -> Column:
    """A text in parts that can be searched one by one; a null is empty."""
    return F.when(F.length(text) > 2 * PART_CHARS, F.regexp_extract_all(text, F.lit(PART), F.lit(0))).otherwise(
        F.array(F.coalesce(text, F.lit("")))
    )


def with_spans(docs: DataFrame, text: str, prefix: str = "") -> DataFrame:
    """``docs`` with an array of spans for each known kind and one, ``random``, of the added ones.

    Positions are characters (code points), ends exclusive. Of a random string that known spans
    overlap, the parts beside them are reported. A null text has no spans.
    """
    kinds = [*(kind for kind, *_ in KNOWN), "random"]
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))

    def moved(spans: Column, by: Column) -> Column:
        return F.transform(
            spans, lambda s: F.struct(s["kind"].alias("kind"), (s["start"] + by).alias("start"), (s["end"] + by).alias("end"))
        )

    def step(acc: Column, part: Column) -> Column:
        return F.struct((acc["at"] + part["length"]).alias("at"), F.concat(acc["starts"], F.array(acc["at"])).alias("starts"))

    found = docs.withColumn(prefix + "parts", F.transform(_parts(F.col(text)), _spans_of_part))
    starts = F.aggregate(prefix + "parts", nothing, step, lambda acc: acc["starts"])
    found = found.withColumn(prefix + "parts", F.arrays_zip(F.col(prefix + "parts").alias("found"), starts.alias("at")))

    def of_kind(kind: str) -> Column:
        return F.flatten(F.transform(prefix + "parts", lambda p: moved(p["found"][kind], p["at"])))

    return found.withColumns({prefix + k: of_kind(k) for k in kinds}).drop(prefix + "parts")


def _in_order(*columns: Column) -> Column:
    """All spans by start; those that start together in the order given."""

    def ranked(spans: Column, rank: int) -> Column:
        return F.transform(
            spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))
        )

    return F.array_sort(F.concat(*(ranked(c, i) for i, c in enumerate(columns))))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _redacted(part: Column) -> Column:
    """A part of a text with its secrets replaced."""

    def clean(found: Column) -> Column:
        spans = _in_order(*(found[k] for k in [*(kind for kind, *_ in KNOWN), "random"]))
        begin = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

        def step(acc: Column, s: Column) -> Column:
            between = F.substring(part, acc["at"] + 1, s["start"] - acc["at"])
            fresh = s["start"] >= acc["at"]
            return F.struct(
                F.when(fresh, F.concat(acc["out"], between, F.lit(REDACTED))).otherwise(acc["out"]).alias("out"),
                F.greatest(acc["at"], s["end"]).alias("at"),
            )

        return F.aggregate(spans, begin, step, lambda acc: F.concat(acc["out"], F.substring(part, acc["at"] + 1, F.length(part))))

    return _let(_spans_of_part(part), clean)


def redact(docs: DataFrame, text: str = "text", length: str = "n_chars") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[SECRET]``; texts without one are unchanged.

    Spans that overlap are replaced together. A column ``length`` that held the text's length is
    kept in step.
    """
    p = unused_prefix(docs)
    clean = F.when(F.col(text).isNotNull(), F.array_join(F.transform(_parts(F.col(text)), _redacted), ""))
    result = docs.withColumn(p + "clean", clean)
    new = {text: F.col(p + "clean")}
    if length in docs.columns:
        same = F.col(length) == F.length(text)
        new[length] = F.when(same, F.length(p + "clean").cast(docs.schema[length].dataType)).otherwise(F.col(length))
    return result.select(*(new.get(c, F.col(c)).alias(c) for c in docs.columns))


def secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document: counts of known kinds, a digest of their spans, and all spans."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    found = with_spans(docs, "text")
    kinds = [k for k, *_ in KNOWN]
    return found.select(
        "doc_id",
        *(F.size(k).cast("long").alias(f"n_{k}") for k in kinds),
        F.sha2(_listed(_in_order(*map(F.col, kinds))), 256).alias("base_sha256"),
        _listed(_in_order(*map(F.col, [*kinds, "random"]))).alias("spans"),
    )
