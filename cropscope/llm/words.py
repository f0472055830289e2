"""Words of many texts as 64-bit hashes, computed on Arrow buffers without Python strings.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; A to Z count as lower case.  All these characters
are single bytes in UTF-8, so the work is done on bytes: a word's hash is a
polynomial over its bytes, read off a running sum over the whole buffer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes of text hashed at once; a longer text forms a slice of its own.
SLICE_BYTES = 1 << 20
#: Most texts in one slice, so that a text's index fits 16 bits.
SLICE_TEXTS = 1 << 16

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
_VALUES = np.arange(1, 257, dtype=np.uint64)
_VALUES[65:91] += np.uint64(32)
_powers: dict[int, np.ndarray] = {}


def word_count(text: Column) -> Column:
    """The number of words of a text column; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers so that every input bit affects every output bit."""
    out = values.astype(np.uint64, copy=True)
    out ^= out >> np.uint64(30)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(31)
    return out


def multipliers(count: int, seed: int = 0) -> np.ndarray:
    """``count`` odd 64-bit multipliers, the same for the same seed."""
    steps = np.arange(1, count + 1, dtype=np.uint64) * np.uint64(_BASE)
    return mix(steps + np.uint64(seed)) | np.uint64(1)


def distinct_sorted(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order (a plain sort, far faster than ``np.unique`` here)."""
    ranked = np.sort(values)
    new = np.ones(len(ranked), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    return ranked[new]


def _powers_of(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count-1) modulo 2**64; the table up to one slice is kept."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        size = max(count, SLICE_BYTES + 1)
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if size == SLICE_BYTES + 1:
            _powers[base] = known
    return known[:count]


def _offsets(texts: pa.LargeStringArray) -> np.ndarray:
    """Where each text begins in the array's bytes, and where the last one ends."""
    return np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]


def text_slices(batch: pa.RecordBatch, column: str, size: int | None = None) -> Iterator[pa.RecordBatch]:
    """The batch cut into runs of rows whose texts hold about ``size`` bytes together, by default ``SLICE_BYTES``."""
    text = batch.column(column).cast(pa.large_string()).fill_null("")
    offsets = _offsets(text)
    begin = 0
    while begin < len(text):
        end = int(np.searchsorted(offsets, offsets[begin] + (size or SLICE_BYTES), "right")) - 1
        end = min(max(end, begin + 1), begin + SLICE_TEXTS, len(text))
        yield batch.slice(begin, end - begin)
        begin = end


def word_forms(texts: pa.Array, stem_bytes: tuple[int, ...] = ()) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (one more entry than texts).

    Null texts have no words.  The first array hashes whole words; one more follows for
    each entry of ``stem_bytes``, over so many leading bytes of each word, which brings
    inflected and compound forms together.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    count = len(texts)
    bounds = _offsets(texts) if count else np.zeros(1, np.int64)
    first, size = int(bounds[0]), int(bounds[-1] - bounds[0])
    if not size:
        return [np.empty(0, np.uint64)] * (1 + len(stem_bytes)), np.zeros(count + 1, np.int64)
    raw = np.frombuffer(texts.buffers()[2], np.uint8, size, first)
    bounds = bounds - first

    inside = ~_SPACES[raw]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < size]
    starts[edges] = inside[edges]
    begins = np.flatnonzero(starts)
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    edges = bounds[1:][bounds[1:] > 0] - 1
    stops[edges] = inside[edges]
    ends = np.flatnonzero(stops)

    sums = np.cumsum(_VALUES[raw] * _powers_of(_BASE, size), dtype=np.uint64)
    before = np.where(begins > 0, sums[begins - 1], np.uint64(0))
    scale = _powers_of(_INVERSE, size)[begins]
    lasts = [ends, *(np.minimum(ends, begins + length - 1) for length in stem_bytes)]
    return [mix((sums[last] - before) * scale) for last in lasts], np.searchsorted(begins, bounds)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin; see ``word_forms``."""
    forms, offsets = word_forms(texts)
    return forms[0], offsets


def word_windows(hashes: np.ndarray, offsets: np.ndarray, width: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words within one text, with the position of its first word."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = np.zeros(count, np.uint64)
    for k, factor in enumerate(multipliers(width, seed)):
        total += hashes[k : k + count] * factor
    room = np.repeat(offsets[1:], np.diff(offsets))[:count]
    at = np.flatnonzero(np.arange(count) + width <= room)
    return mix(total[at]), at


def texts_of(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The index of the text that each word position lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[positions]
