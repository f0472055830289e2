"""Conversations as training text with a loss mask aligned to tokens by offsets.

A conversation is rendered turn after turn as

    <|im_start|>role
    text<|im_end|>

and encoded once, with the place of every token in the text.  Turns and tokens are both
sorted by place, so a binary search finds the tokens of each assistant text, whose
learned part is the overlap of token and text.

Control strings inside roles and texts are escaped by a backslash after ``<`` (``<|`` is
written ``<\\|``, ``<\\|`` is written ``<\\\\|`` and so on), which can be undone exactly.

A very long conversation is rendered in segments of whole turns.  No token spans a
control string, so the segments' tokens are those of the whole conversation, and no task
holds more than a segment.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
#: Characters after which a segment ends with its turn.
SEGMENT_CHARS = 1 << 20

_TURN = re.compile(re.escape(START) + r"(.*?)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)
FORMATTED = "conv_id long, segment int, n_turns int, text string, input_ids array<int>, loss_spans array<int>"


def escape(text: str) -> str:
    """The text without any control string."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def render(turns: list[tuple[str, str]]) -> tuple[str, np.ndarray]:
    """The formatted text, and (begin, end) of every learned text in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{_escape_role(role)}\n", escape(text)
        if role == LEARNED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def loss_spans(tokens: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """(token number, begin, end) of the part of each token that is learned.

    ``tokens`` and ``spans`` hold (begin, end) in the same text, both in order.
    """
    first = np.searchsorted(tokens[:, 1], spans[:, 0], "right")
    last = np.searchsorted(tokens[:, 0], spans[:, 1], "left")
    counts = np.maximum(last - first, 0)
    owner = np.repeat(np.arange(len(spans)), counts)
    number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + first[owner]
    begin = np.maximum(tokens[number, 0], spans[owner, 0])
    end = np.minimum(tokens[number, 1], spans[owner, 1])
    return np.stack([number, begin, end], axis=1)[end > begin]


def parse(text: str) -> list[tuple[str, str]]:
    """The turns of a formatted text."""
    return [(_unescape_role(m[1]), unescape(m[2])) for m in _TURN.finditer(text)]


def learned_text(text: str, spans: np.ndarray) -> Iterator[str]:
    """The text under the mask, turn by turn, unescaped; ``spans`` as from ``loss_spans``.

    Tokens that hold parts of one character overlap; each character counts once.
    """
    pieces, reached = [], None
    for _, begin, end in spans.tolist():
        if reached is not None and begin > reached:
            yield unescape("".join(pieces))
            pieces = []
        pieces.append(text[begin if reached is None else max(begin, reached) : end])
        reached = end if reached is None else max(end, reached)
    if pieces:
        yield unescape("".join(pieces))


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, list[tuple[str, str]]]]:
    """(conversation, segment number, turns) of rows sorted by conversation and turn."""
    rows = (
        row
        for batch in batches
        for row in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "role", "text")))
    )
    for conversation, turns in groupby(rows, key=lambda row: row[0]):
        number, size, held = 0, 0, []
        for _, role, text in turns:
            if size > SEGMENT_CHARS:
                yield conversation, number, held
                number, size, held = number + 1, 0, []
            held.append((role or "", text or ""))
            size += len(held[-1][0]) + len(held[-1][1])
        yield conversation, number, held


def format_conversations(turns: DataFrame, tokenizer_path: str) -> DataFrame:
    """Formatted and encoded conversations with their loss masks.

    ``turns`` has conv_id, turn, role and text; ``tokenizer_path`` names a byte-level
    tokenizer file of the tokenizers library, to which the two control strings are added
    as tokens.  Returns one row per segment: conv_id, segment (from 0), n_turns, text,
    input_ids, and loss_spans, which lists token number, begin and end of every learned
    part of a token, flattened.  Turns with equal or null numbers come in the order of
    role and text, null ones first.  Null roles and texts count as empty; rows with a null
    conv_id form one conversation.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = turns.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(shared.value)
        tokenizer.add_special_tokens([START, END])
        for conversation, number, held in _segments(batches):
            text, spans = render(held)
            encoded = tokenizer.encode(text, add_special_tokens=False)
            learned = loss_spans(np.array(encoded.offsets, np.int64).reshape(-1, 2), spans)
            yield pa.record_batch(
                {
                    "conv_id": pa.array([conversation], pa.int64()),
                    "segment": pa.array([number], pa.int32()),
                    "n_turns": pa.array([len(held)], pa.int32()),
                    "text": [text],
                    "input_ids": pa.array([encoded.ids], pa.list_(pa.int32())),
                    "loss_spans": pa.array([learned.reshape(-1)], pa.list_(pa.int32())),
                }
            )

    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(encode, FORMATTED)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What the formatted conversations say when read back, one row per conversation.

    Returns conv_id, n_turns, turns_sha256 (over role, line feed, text, line feed of every
    turn), loss_chars and loss_sha256 (all learned text in order) and formatted_chars.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conversation, segments in groupby(rows, key=lambda row: row["conv_id"]):
            count, chars, learned_chars = 0, 0, 0
            turns, learned = hashlib.sha256(), hashlib.sha256()
            for segment in segments:
                chars += len(segment["text"])
                for role, text in parse(segment["text"]):
                    count += 1
                    turns.update(f"{role}\n{text}\n".encode())
                for text in learned_text(segment["text"], np.array(segment["loss_spans"]).reshape(-1, 3)):
                    learned_chars += len(text)
                    learned.update(text.encode())
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "conv_id": conversation,
                        "n_turns": count,
                        "turns_sha256": turns.hexdigest(),
                        "loss_chars": learned_chars,
                        "loss_sha256": learned.hexdigest(),
                        "formatted_chars": chars,
                    }
                ]
            )

    ordered = formatted.select("conv_id", "segment", "text", "loss_spans").repartition("conv_id")
    return ordered.sortWithinPartitions("conv_id", "segment").mapInArrow(
        read,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
