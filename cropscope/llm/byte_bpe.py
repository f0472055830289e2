"""Byte-level BPE encoding and decoding on an Aho-Corasick automaton of the vocabulary.

A text is first cut by the vocabulary's split pattern.  Each piece is then covered with the
longest tokens from left to right.  A token may follow another only if plain merging of
both leaves them as they are; otherwise the next shorter token is tried, and where none
fits the last token is taken back.  Which neighbours fit is remembered, so the work grows
with the length of a piece, and the result is the one that the ordered merges give.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropscope.llm.spaced import Remembered, distinct_parts
from cropscope.llm.words import text_slices

#: The split pattern of the common English byte-level vocabularies: contractions, words,
#: numbers, other signs and white space, the first three with a leading space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces of up to so many bytes are encoded side by side, and how many of them at once.
SHORT_BYTES, SHORT_PIECES = 32, 1 << 14
#: Bytes of text whose distinct parts are encoded at once.
ENCODED_AT_ONCE = 1 << 22


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a line holds a token in base 64 and its id."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


class BytePairs:
    """Encodes pieces of bytes by a vocabulary in which every single byte is a token.

    Bytes are matched as the Latin-1 characters of the same numbers.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ids = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ids.items():
            self.automaton.add_word(token, rank)
        self.automaton.make_automaton()
        self.never = 1 + max(ranks.values())
        self.tokens = [""] * self.never
        for token, rank in self.ids.items():
            self.tokens[rank] = token
        self.lengths = np.array([*map(len, self.tokens)])
        self.window = max(map(len, self.ids))
        self.growth = lru_cache(None)(self._growth)
        self.fits = lru_cache(1 << 18)(self._fits)
        self.shorter = lru_cache(1 << 16)(self._shorter)
        self.shorter_ids = np.array([self.ids.get(self._shorter(token), -1) for token in self.tokens])

    def merged(self, text: str, stop: int = 1) -> list[str]:
        """A short text after merging the neighbours of the lowest rank until ``stop`` tokens are left."""
        tokens = list(text)
        while len(tokens) > stop:
            ranks = [self.ids.get(a + b, self.never) for a, b in zip(tokens, tokens[1:])]
            best = min(ranks)
            if best == self.never:
                break
            at = ranks.index(best)
            tokens[at : at + 2] = [tokens[at] + tokens[at + 1]]
        return tokens

    def _growth(self, token: str, side: int) -> list[tuple[str, int]]:
        """What stands at the first (0) or last (-1) byte of a token while it is merged, and until which rank."""
        if len(token) == 1:
            return [(token, self.never)]
        halves = self.merged(token, 2)
        if len(halves) > 2:  # no order of merges makes this token
            return []
        steps = self.growth(halves[side], side)
        return steps and [*steps[:-1], (steps[-1][0], self.ids[token]), (token, self.never)]

    def _fits(self, left: str, right: str) -> bool:
        """Whether merging both tokens' bytes gives just these two tokens.

        It does unless, at some time, what then stands left and right of the border has a
        lower rank together than the next merge of either side.  Of equal ranks the one
        further left goes first.
        """
        ends, begins = self.growth(left, -1), self.growth(right, 0)
        if not ends or not begins:
            return False
        i = j = 0
        while True:
            (a, until_a), (b, until_b) = ends[i], begins[j]
            rank = self.ids.get(a + b, self.never)
            if rank < until_a and rank <= until_b:
                return False
            if until_a == until_b == self.never:
                return True
            if until_a <= until_b:
                i += 1
            else:
                j += 1

    def _shorter(self, token: str) -> str | None:
        return next((token[:size] for size in range(len(token) - 1, 0, -1) if token[:size] in self.ids), None)

    def encode(self, piece: bytes) -> list[int]:
        """The token ids of one piece."""
        text = piece.decode("latin-1")
        if text in self.ids:
            return [self.ids[text]]
        ids, fits, shorter = self.ids, self.fits, self.shorter
        search, window = self.automaton.iter_long, self.window
        longest = search(text)  # serves until another token than the longest is taken
        tokens: list[str] = []
        closed = set()  # ends from which the rest of the piece can't be covered
        at, size = 0, len(text)
        while at < size:
            token = self.tokens[next(longest or search(text[at : at + window]))[1]]
            while True:
                while token and (at + len(token) in closed or (tokens and not fits(tokens[-1], token))):
                    token, longest = shorter(token), None
                if token:
                    break
                closed.add(at)
                token = tokens.pop()
                at -= len(token)
            tokens.append(token)
            at += len(token)
        return [ids[token] for token in tokens]

    def _fit_each(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``fits`` for every two ids; everything fits behind the start of a piece, -1."""
        pairs, place = np.unique(left * self.never + right, return_inverse=True)
        met = pairs[pairs >= 0]
        spelled = [map(self.tokens.__getitem__, ids.tolist()) for ids in (met // self.never, met % self.never)]
        return np.concatenate([np.ones(len(pairs) - len(met), bool), np.fromiter(map(self.fits, *spelled), bool, len(met))])[place]

    def encode_short(self, pieces: list[bytes]) -> list[bytes]:
        """The token ids of each short piece as 32-bit integers.

        Takes the steps of ``encode``, each for all pieces at once.  The longest token at every
        place comes from one pass over all pieces.
        """
        sizes = np.array([*map(len, pieces)])
        begins = np.cumsum(sizes + 1) - sizes - 1
        # No token holds the character between two pieces.
        matches = self.automaton.iter("\u0100".join([piece.decode("latin-1") for piece in pieces]))
        ends, ids = np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        longest = np.empty(sizes.sum() + len(sizes), np.int64)
        longest[ends + 1 - self.lengths[ids]] = ids  # matches come by their end, so the longest is the last
        taken = np.full((len(sizes), sizes.max() + 1), -1, np.int32)
        closed = np.zeros(taken.shape, bool)
        counts = np.zeros(len(sizes), np.int64)
        rows, at, token = np.arange(len(sizes)), np.zeros(len(sizes), np.int64), longest[begins]
        while len(rows):
            stop = at + self.lengths[token]
            fit = (token >= 0) & ~closed[rows, np.minimum(stop, sizes[rows])]
            fit[fit] = self._fit_each(taken[rows[fit], counts[rows[fit]]].astype(np.int64), token[fit])
            back = token < 0
            token[~fit & ~back] = self.shorter_ids[token[~fit & ~back]]
            closed[rows[back], at[back]] = True
            token[back] = taken[rows[back], counts[rows[back]]]
            at[back] -= self.lengths[token[back]]
            counts[rows[back]] -= 1
            counts[rows[fit]] += 1
            taken[rows[fit], counts[rows[fit]]] = token[fit]
            at[fit] = stop[fit]
            open_ = at < sizes[rows]
            rows, at, token, fit = rows[open_], at[open_], token[open_], fit[open_]
            token[fit] = longest[begins[rows[fit]] + at[fit]]
        return [row[4 : 4 * count + 4] for row, count in zip(map(bytes, taken), counts.tolist())]


def text_encoder(ranks: dict[bytes, int], pattern: str) -> Callable[[pa.Array], pa.ListArray]:
    """A function from an array of texts to the token ids of each; null texts have none."""
    pairs, find = BytePairs(ranks), regex.compile(pattern).findall

    def encode(new: list[str]) -> list[bytes]:
        spelled = [piece.encode() for piece in new]
        short = [piece for piece in spelled if len(piece) <= SHORT_BYTES]
        encoded = chain.from_iterable(pairs.encode_short(short[k : k + SHORT_PIECES]) for k in range(0, len(short), SHORT_PIECES))
        return [next(encoded) if len(piece) <= SHORT_BYTES else array("I", pairs.encode(piece)).tobytes() for piece in spelled]

    remembered = Remembered(encode)

    def encode_all(texts: pa.Array) -> pa.ListArray:
        parts, begins = distinct_parts(texts)
        pieces, stops = [], [0]
        for part in parts.dictionary.to_pylist():
            pieces += find(part)
            stops.append(len(pieces))
        pieces = pa.array(pieces, pa.large_string()).dictionary_encode()
        found = remembered.of([pieces.dictionary.to_pylist()])[0]
        ids = pa.array(np.frombuffer(b"".join(found), np.int32))
        tokens = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]) // 4, pa.int32()), ids)
        # From the tokens of each piece to those of each part, and on to those of each text.
        for places, bounds in ((pieces.indices, stops), (parts.indices, begins)):
            spread = tokens.take(places)
            tokens = pa.ListArray.from_arrays(spread.offsets.take(pa.array(bounds, pa.int64())), spread.values)
        return tokens

    return encode_all


def encode_bytes(
    docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Every text as token ids, without special tokens.

    Returns id and token_ids (array of int), one row per input row.  Null texts count as
    empty, and empty texts have no tokens.  Other columns are left out.  ``pattern`` must
    begin a new piece at each single space between two visible characters.
    """
    with open(ranks_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all = text_encoder(read_ranks(shared.value), pattern)
        for batch in batches:
            for part in text_slices(batch, "text", ENCODED_AT_ONCE):
                yield pa.record_batch({"id": part.column("id"), "token_ids": encode_all(part.column("text"))})

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(encode, f"id {kind}, token_ids array<int>").withColumnRenamed("id", id_column)


def decode_bytes(encoded: DataFrame, ranks_path: str, id_column: str = "doc_id") -> DataFrame:
    """The bytes that token ids stand for, with the ids as little-endian unsigned 32-bit integers.

    Takes and returns one row per text: id, n_tokens, packed_ids and decoded.  A null list
    counts as empty.
    """
    with open(ranks_path, "rb") as file:
        shared = encoded.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = read_ranks(shared.value)
        known = {rank: token for token, rank in ranks.items()}
        tokens = pa.array([known.get(rank) for rank in range(max(known) + 1)], pa.binary())
        for batch in batches:
            lists = batch.column("token_ids").fill_null([])
            size = pc.list_value_length(lists)
            ids = lists.flatten()
            offsets = np.concatenate([[0], np.cumsum(size.to_numpy(), dtype=np.int64)]).astype(np.int32)
            packed = ids.to_numpy().astype("<u4").tobytes()
            texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), tokens.take(ids)), b"")
            yield pa.record_batch(
                {
                    "id": batch.column("id"),
                    "n_tokens": size.cast(pa.int64()),
                    "packed_ids": pa.array([packed[4 * a : 4 * b] for a, b in zip(offsets, offsets[1:])], pa.binary()),
                    "decoded": texts,
                }
            )

    lists = encoded.select(F.col(id_column).alias("id"), "token_ids")
    kind = lists.schema["id"].dataType.simpleString()
    return lists.mapInArrow(decode, f"id {kind}, n_tokens long, packed_ids binary, decoded binary").withColumnRenamed("id", id_column)
