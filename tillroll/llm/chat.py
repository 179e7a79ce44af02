"""Chat formatting that can be read back: turns to marked-up text and loss mask, and back again.

A turn is written as ``<|im_start|>role``, a line break, its text and ``<|im_end|>`` with a line
break; a conversation is its turns in order. Texts may hold the markers themselves. So every
rendered turn is parsed again and compared with its source. Where they differ, the conflicting
content is escaped, and the turn rendered and parsed once more, until it comes back identical.

An escaped marker has a backslash after its first two characters (``<|\\im_end|>``); a text that
already looks like this gets one backslash more. Texts without conflicts are never altered.
Because each turn reads back on its own, turns are rendered where they lie, however long their
conversation is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
PART_CHARS = 1 << 20

_MARKER = re.compile(r"<\|(\\*)(im_start|im_end|line)\|>")
_ESCAPED = re.compile(r"<\|\\(\\*)(im_start|im_end|line)\|>")

PART_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("part", pa.int64()),
        ("formatted", pa.string()),
        ("loss_starts", pa.list_(pa.int32())),
        ("loss_ends", pa.list_(pa.int32())),
    ]
)
DIGEST_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
    ]
)


def _escape(text: str) -> str:
    return _MARKER.sub(r"<|\\\1\2|>", text)


def _unescape(text: str) -> str:
    return _ESCAPED.sub(r"<|\1\2|>", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str, int, int]]:
    """Role, text, and where the text lies in ``formatted``, for each turn.

    Raises ``ValueError`` on anything that is not a sequence of whole turns.
    """
    at = 0
    while at < len(formatted):
        role = at + len(START)
        end = formatted.find(END, role)
        text = formatted.find("\n", role, end) + 1
        whole = formatted.startswith(START, at) and end >= 0 and formatted.startswith("\n", end + len(END))
        if not whole or text == 0 or formatted.find(START, role, end) >= 0:
            raise ValueError(f"no turn at character {at}")
        yield (
            _unescape(formatted[role : text - 1].replace("<|line|>", "\n")),
            _unescape(formatted[text:end]),
            text,
            end,
        )
        at = end + len(END) + 1


def _reads_back(rendered: str, role: str, text: str) -> bool:
    try:
        return [(r, t) for r, t, _, _ in parse_turns(rendered)] == [(role, text)]
    except ValueError:
        return False


def render_turn(role: str | None, text: str | None) -> str:
    """One turn as text that parses back to exactly this role and text; a null is empty."""
    role, text = role or "", text or ""
    shown_role, shown_text = role, text
    rendered = f"{START}{shown_role}\n{shown_text}{END}\n"
    if not _reads_back(rendered, role, text):
        shown_text = _escape(text)
        rendered = f"{START}{shown_role}\n{shown_text}{END}\n"
    if not _reads_back(rendered, role, text):
        shown_role = _escape(role).replace("\n", "<|line|>")
        rendered = f"{START}{shown_role}\n{shown_text}{END}\n"
        if not _reads_back(rendered, role, text):
            raise ValueError("a turn does not read back")
    return rendered


def _render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for turns in batches:
        pairs = zip(turns.column("role").to_pylist(), turns.column("text").to_pylist(), strict=True)
        rendered = pa.array([render_turn(role, text) for role, text in pairs], pa.string())
        yield pa.RecordBatch.from_arrays(
            [turns.column("conv_id"), turns.column("turn"), rendered], ["conv_id", "turn", "rendered"]
        )


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring rendered turns of a conversation as parts of about ``PART_CHARS``."""

    def part() -> dict:
        formatted = "".join(held)
        spans = [(a, b) for role, _, a, b in parse_turns(formatted) if role == TRAINED_ROLE]
        return {
            "conv_id": conv,
            "part": number,
            "formatted": formatted,
            "loss_starts": [a for a, _ in spans],
            "loss_ends": [b for _, b in spans],
        }

    conv, number, held, size = None, 0, [], 0
    for turns in batches:
        out = []
        for c, rendered in zip(turns.column("conv_id").to_pylist(), turns.column("rendered").to_pylist(), strict=True):
            if held and (c != conv or size >= PART_CHARS):
                out.append(part())
                number, held, size = number + 1 if c == conv else 0, [], 0
            conv = c
            held.append(rendered)
            size += len(rendered)
        yield pa.RecordBatch.from_pylist(out, schema=PART_SCHEMA)
    if held:
        yield pa.RecordBatch.from_pylist([part()], schema=PART_SCHEMA)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Conversations as training text with a loss mask.

    ``turns`` has ``conv_id, turn, role, text``, other columns are ignored; turns are ordered by
    ``turn`` (nulls first), ties by what they say. The result has, for each conversation,
    numbered parts of whole turns: ``formatted`` (the parts in order are the conversation) and
    the spans of it that carry loss, which are the assistant's texts. The parts of a conversation
    are neighbours and in order. A conversation of any length is streamed through its task, so no
    task holds more than a part of it. Turns without a ``conv_id`` make one conversation.
    """
    rendered = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text"
    ).mapInArrow(_render, "conv_id long, turn long, rendered string")
    return (
        rendered.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "rendered")
        .mapInArrow(_join, from_arrow_schema(PART_SCHEMA))
    )


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def row() -> dict:
        return {
            "conv_id": conv,
            "n_turns": n_turns,
            "turns_sha256": turns.hexdigest(),
            "loss_chars": loss_chars,
            "loss_sha256": loss.hexdigest(),
            "formatted_chars": chars,
        }

    turns = None
    for parts in batches:
        out = []
        for p in parts.to_pylist():
            if p["part"] == 0:
                if turns is not None:
                    out.append(row())
                conv, n_turns, loss_chars, chars = p["conv_id"], 0, 0, 0
                turns, loss = hashlib.sha256(), hashlib.sha256()
            formatted = p["formatted"]
            for role, text, _, _ in parse_turns(formatted):
                turns.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for a, b in zip(p["loss_starts"], p["loss_ends"], strict=True):
                text = _unescape(formatted[a:b])
                loss.update(text.encode())
                loss_chars += len(text)
            chars += len(formatted)
        yield pa.RecordBatch.from_pylist(out, schema=DIGEST_SCHEMA)
    if turns is not None:
        yield pa.RecordBatch.from_pylist([row()], schema=DIGEST_SCHEMA)


def read_back(formatted: DataFrame, in_order: bool = False) -> DataFrame:
    """Digests of what formatted conversations say once parsed again.

    Per conversation: its turns and their SHA-256 (role, line break, text, line break for each),
    the characters and SHA-256 of the text under the loss mask, and the formatted length.
    ``in_order`` says that the parts lie as ``format_conversations`` returns them; parts read
    from storage are first brought together and sorted.
    """
    if not in_order:
        formatted = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return formatted.mapInArrow(_digest, from_arrow_schema(DIGEST_SCHEMA))


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and return what their text reads back as."""
    return read_back(format_conversations(turns), in_order=True)
