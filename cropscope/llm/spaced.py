"""Texts cut at single spaces, so that tokenizers can remember what they made of each part.

Byte-level and piece tokenizers never join characters across a single space between two
visible characters: the space always begins a new token.  Such parts are short and repeat
often, so remembering their tokens saves most of the encoding.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from typing import TypeVar

import numpy as np
import pyarrow as pa

_SPACE = re.compile(r"(?<=\S) (?=\S)")
#: First bytes of the characters beyond ASCII among which there is white space.
_DOUBTFUL = np.zeros(256, bool)
_DOUBTFUL[[0xC2, 0xE1, 0xE2, 0xE3]] = True
_CLEAR = ~_DOUBTFUL
_CLEAR[:33] = _CLEAR[127] = False

Made = TypeVar("Made")


def parts(text: str) -> list[str]:
    """The text without its single spaces; all parts but the first stood behind one."""
    return _SPACE.split(text)


def distinct_parts(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The parts of all texts in order, each distinct one spelled once, and where each text's parts begin.

    Joined again they give the texts: all parts but a text's first keep the space before them.
    Null texts have no parts.  Works on bytes; beside a character that might be white space
    beyond ASCII no cut is made, so that some parts hold single spaces.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    first, size = int(bounds[0]), int(bounds[-1] - bounds[0])
    if not size:
        return pa.array([], pa.large_string()).dictionary_encode(), np.zeros(len(texts) + 1, np.int64)
    data, bounds = texts.buffers()[2].slice(first, size), bounds - first
    raw = np.frombuffer(data, np.uint8)
    spaces = np.flatnonzero(raw[1:-1] == 32) + 1
    before = raw[spaces - 1]
    seen = (before > 32) & (before != 127) & _CLEAR[raw[spaces + 1]]
    seen &= (before < 128) | ~(_DOUBTFUL[raw[spaces - 2]] | _DOUBTFUL[raw[spaces - 3]])
    begins = np.zeros(size, bool)
    begins[spaces[seen]] = True
    begins[bounds[1:] - 1] = False
    begins[bounds[:-1][bounds[:-1] < size]] = True
    starts = np.flatnonzero(begins)
    parts = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, size)), data)
    return parts.dictionary_encode(), np.searchsorted(starts, bounds)


class Remembered(dict[str, Made]):
    """What ``make`` gives for each part of a text, for the parts met lately.

    ``make`` takes the new parts of many texts at once and returns one value for each.  Once
    ``size`` parts are held they become the older half of the memory, from which those that
    are met again come back; the rest is forgotten at the next turn.  Parts of more than
    ``longest`` characters are not held.
    """

    def __init__(self, make: Callable[[list[str]], Iterable[Made]], size: int = 1 << 17, longest: int = 64):
        super().__init__()
        self.make, self.size, self.longest = make, size, longest
        self.older: dict[str, Made] = {}

    def of(self, texts: list[list[str]]) -> list[list[Made]]:
        """The values of the parts of each text."""
        if len(self) > self.size:
            self.older = dict(self)
            self.clear()
        unmet = {part for text in texts for part in text if part not in self}
        known = {part: self.older[part] for part in unmet if part in self.older}
        new = list(unmet - known.keys())
        self.update(known)
        self.update(zip(new, self.make(new)))
        found = [[self[part] for part in text] for text in texts]
        for part in new:
            if len(part) > self.longest:
                del self[part]
        return found
