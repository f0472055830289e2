"""Which tokens of two tokenizers cover the same bytes of a text, and how often tokens meet.

Both tokenizers cover a text from start to end, so each gives an ascending array of the
byte offsets at which its tokens end.  Where both arrays hold the same offset a group ends.
Long stretches have one token on either side: there the arrays agree at a fixed shift of
their indexes, which is probed in doubling steps.  Only the tokens between such stretches
are walked one by one; they give the next shift.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropscope.llm.pieces import piece_bytes
from cropscope.llm.spaced import Remembered, parts
from cropscope.llm.words import text_slices
from cropscope.session import scratch_path

#: Most token pairs whose counts every task holds; the counts of all others are joined.
KNOWN_PAIRS = 1_000_000
#: Parts of texts whose tokens a task remembers.
KEPT_PARTS = 1 << 17
#: New parts that are encoded as one text.
RUN_PARTS = 64
#: Texts whose links meet their counts at once.
WEIGHED_ROWS = 1000


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where two ascending arrays with equal last values hold the same value, as an index into each."""
    size, a_bytes, b_bytes = len(a), a.astype(np.int64).tobytes(), b.astype(np.int64).tobytes()
    a_list, b_list = a.tolist(), b.tolist()
    runs = []  # first index in a, first index in b, length
    i = j = 0
    while i < size:
        x, y = a_list[i], b_list[j]
        while x != y:  # an irregular group: walk to its end
            if x < y:
                i += 1
                x = a_list[i]
            else:
                j += 1
                y = b_list[j]
        length, step = 1, 1
        at, to = 8 * i + 8, 8 * j + 8
        while step:
            ahead = a_bytes[at : at + 8 * step]
            if ahead and ahead == b_bytes[to : to + 8 * step]:
                taken = len(ahead) // 8
                length, at, to = length + taken, at + 8 * taken, to + 8 * taken
                step *= 2
            elif step > 1:  # the stretch ends within this step: find out where by halving
                while step := step // 2:
                    if a_bytes[at : at + 8 * step] == b_bytes[to : to + 8 * step] != b"":
                        length, at, to = length + step, at + 8 * step, to + 8 * step
            else:
                break
        runs.append((i, j, length))
        i, j = i + length, j + length
    if not runs:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    first_a, first_b, lengths = np.array(runs, np.int64).T
    within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return np.repeat(first_a, lengths) + within, np.repeat(first_b, lengths) + within


def _spelled_bytes() -> dict[str, int]:
    """The character by which byte-level vocabularies spell each byte.

    Visible Latin-1 characters stand for themselves, the other bytes for the characters
    from number 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + k): byte for k, byte in enumerate(hidden)}


def _byte_tokens(tokenizer) -> list[bytes]:
    """The bytes of each token of a byte-level tokenizer."""
    spelled, added = _spelled_bytes(), tokenizer.get_added_tokens_decoder()
    tokens = {i: bytes(spelled[c] for c in token) for token, i in tokenizer.get_vocab(False).items() if i not in added}
    tokens |= {i: token.content.encode() for i, token in added.items()}
    return [tokens.get(i, b"") for i in range(max(tokens) + 1)]


class TokenGroups:
    """The tokens of a slice of texts, dealt into groups.

    ``a_ids`` and ``b_ids`` hold the tokens of all texts in order; ``a_stops`` and
    ``b_stops`` where each group's tokens end; ``texts`` where each text's groups end.
    """

    def __init__(self, a_ids: np.ndarray, b_ids: np.ndarray, a_stops: np.ndarray, b_stops: np.ndarray, texts: np.ndarray):
        self.a_ids, self.b_ids, self.a_stops, self.b_stops, self.texts = a_ids, b_ids, a_stops, b_stops, texts
        self.a_sizes, self.b_sizes = np.diff(a_stops, prepend=0), np.diff(b_stops, prepend=0)

    def per_text(self, stops: np.ndarray) -> np.ndarray:
        """How many of the things that end at ``stops``, given per group, each text has."""
        return np.diff(np.concatenate([[0], stops])[self.texts], prepend=0)

    def links(self, b_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Every link as a * b_size + b, and where each text's links end."""
        sizes = self.a_sizes * self.b_sizes
        stops = np.cumsum(sizes)
        group = np.repeat(np.arange(len(sizes)), sizes)
        within = np.arange(len(group)) - np.repeat(stops - sizes, sizes)
        a = (self.a_stops - self.a_sizes)[group] + within // self.b_sizes[group]
        b = (self.b_stops - self.b_sizes)[group] + within % self.b_sizes[group]
        return self.a_ids[a].astype(np.int64) * b_size + self.b_ids[b], np.concatenate([[0], stops])[self.texts]

    def written(self, spelled: pa.Array, ids: int) -> tuple[bytes, np.ndarray]:
        """Each text's groups written as ``a1,a2|b1;a3|b2,b3;``, and where each text ends.

        ``spelled`` holds all ids followed by a comma, then all by a bar, then all by a semicolon.
        """
        order = np.empty(len(self.a_ids) + len(self.b_ids), np.int64)
        a_marked, b_marked = self.a_ids.astype(np.int64), self.b_ids.astype(np.int64)
        a_marked[self.a_stops - 1] += ids
        b_marked[self.b_stops - 1] += 2 * ids
        order[np.arange(len(a_marked)) + np.repeat(self.b_stops - self.b_sizes, self.a_sizes)] = a_marked
        order[np.arange(len(b_marked)) + np.repeat(self.a_stops, self.b_sizes)] = b_marked
        written = spelled.take(pa.array(order))
        ends = np.frombuffer(written.buffers()[1], np.int64)
        return (written.buffers()[2] or pa.py_buffer(b"")).to_pybytes(), ends[np.concatenate([[0], self.a_stops + self.b_stops])[self.texts]]


class Aligner:
    """Encodes texts by a byte-level tokenizer (a) and a piece model (b), and groups their tokens.

    Both see the text behind one space, which the piece model adds by itself.
    """

    def __init__(self, byte_tokenizer: bytes, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        a = Tokenizer.from_str(byte_tokenizer.decode())
        a.encode_special_tokens = True  # their strings within a text are plain text
        b = SentencePieceProcessor(model_proto=piece_model)
        a_tokens, b_tokens = _byte_tokens(a), piece_bytes(piece_model).to_pylist()
        self.a_lengths = np.array([len(token) for token in a_tokens])
        self.b_lengths = np.array([len(token) for token in b_tokens])
        self.b_size = len(b_tokens)
        ids = max(len(a_tokens), len(b_tokens))
        spelled = pa.array([f"{i}{mark}".encode() for mark in ",|;" for i in range(ids)], pa.large_binary())

        a_bytes, b_bytes = (pa.array(tokens, pa.large_binary()) for tokens in (a_tokens, b_tokens))

        def exact(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Which texts both tokenizers give back byte for byte, and both tokenizers' ids of those texts."""
            found = [each.ids for each in a.encode_batch_fast([" " + text for text in texts], add_special_tokens=False)]
            wanted = [b" " + text.encode() for text in texts]
            sizes = np.array([len(text) for text in wanted], np.int64)
            good, sides = np.ones(len(texts), bool), []
            for found, tokens, lengths in ((found, a_bytes, self.a_lengths), (b.encode(texts, num_threads=1), b_bytes, self.b_lengths)):
                ids, counts = np.fromiter(chain.from_iterable(found), np.int32), np.array([len(text) for text in found], np.int64)
                ends = np.concatenate([[0], np.cumsum(lengths[ids])])[np.concatenate([[0], np.cumsum(counts)])]
                given = (tokens.take(pa.array(ids)).buffers()[2] or pa.py_buffer(b"")).to_pybytes()[: ends[-1]]
                if not np.array_equal(np.diff(ends), sizes) or given != b"".join(wanted):
                    good &= [given[start:end] == text for text, start, end in zip(wanted, ends.tolist(), ends[1:].tolist())]
                sides.append((ids, counts))
            return good, *(ids[np.repeat(good, counts)] for ids, counts in sides)

        def encode(new: list[str]) -> Iterator[tuple[list[str], np.ndarray, np.ndarray, np.ndarray]]:
            """Parts that both tokenizers give back, the ends of their bytes, and both tokenizers' ids.

            Runs of parts are encoded as one text, which is faster.  Parts with white space at
            either end, and those of runs that aren't given back, are encoded by themselves.
            """
            runs = groupby(enumerate(new), lambda at: at[0] // RUN_PARTS if at[1] and at[1] == at[1].strip() else -1 - at[0])
            runs = [[part for _, part in run] for _, run in runs]
            for _ in range(2):
                good, a_ids, b_ids = exact([" ".join(run) for run in runs])
                given = [part for run, kept in zip(runs, good) if kept for part in run]
                yield given, np.cumsum([1 + len(part.encode()) for part in given], dtype=np.int64), a_ids, b_ids
                runs = [[part] for run, kept in zip(runs, good) if not kept for part in run]

        def tokens(new: list[str]) -> list[tuple[bytes, bytes] | None]:
            """Both tokenizers' ids of each part, or None where they don't give its bytes back."""
            made = {}
            for given, ends, *sides in encode(new):
                stops = [np.searchsorted(np.cumsum(size[ids]), ends) + 1 for ids, size in zip(sides, (self.a_lengths, self.b_lengths))]
                split = (np.split(ids, stop) for ids, stop in zip(sides, stops))
                made.update((part, (x.tobytes(), y.tobytes())) for part, x, y in zip(given, *split))
            return [made.get(part) for part in new]

        def link(new: list[str]) -> list[tuple[bytes, bytes, bytes] | None]:
            """Each part's written groups, its links, and its numbers of tokens and groups."""
            made = {}
            for given, ends, a_ids, b_ids in encode(new):
                groups = self.align(a_ids, b_ids, np.searchsorted(np.cumsum(self.a_lengths[a_ids]), ends) + 1)
                links, link_ends = groups.links(self.b_size)
                written, written_ends = groups.written(spelled, ids)
                counts = np.column_stack([groups.per_text(groups.a_stops), groups.per_text(groups.b_stops), np.diff(groups.texts, prepend=0)])
                links, counts = links.tobytes(), counts.astype(np.int32).tobytes()
                i = k = n = 0
                for part, j, m in zip(given, written_ends.tolist(), link_ends.tolist()):
                    made[part] = written[i:j], links[8 * k : 8 * m], counts[n : n + 12]
                    i, k, n = j, m, n + 12
            return [made.get(part) for part in new]

        self.encoded, self.linked = Remembered(tokens, KEPT_PARTS), Remembered(link, KEPT_PARTS)

    def align(self, a_ids: np.ndarray, b_ids: np.ndarray, a_stops: np.ndarray) -> TokenGroups:
        """The groups of texts given as both tokenizers' ids; ``a_stops`` tells where each text's a tokens end."""
        a_last, b_last = common_ends(np.cumsum(self.a_lengths[a_ids]), np.cumsum(self.b_lengths[b_ids]))
        return TokenGroups(a_ids, b_ids, a_last + 1, b_last + 1, np.searchsorted(a_last + 1, a_stops, "right"))

    def groups(self, texts: list[str | None]) -> TokenGroups:
        """The token groups of each text.

        Texts that are null or empty, or that either tokenizer doesn't give back byte for
        byte, have none.
        """
        found = self.encoded.of([parts(text) if text else [] for text in texts])
        found = [[] if None in made else made for made in found]
        a_ids, b_ids = (np.frombuffer(b"".join([pair[side] for made in found for pair in made]), np.int32) for side in (0, 1))
        return self.align(a_ids, b_ids, np.cumsum([sum(len(a) for a, _ in made) // 4 for made in found], dtype=np.int64))

    def links(self, texts: list[str | None]) -> tuple[list[list[tuple[bytes, bytes, bytes]]], np.ndarray, np.ndarray, np.ndarray]:
        """What each text's parts give, and its distinct links: the text's index, the link, how often it occurs.

        Both tokenizers begin a token at the space before each part, so groups never cross
        parts, and those of a repeated part are aligned once.
        """
        found = self.linked.of([parts(text) if text else [] for text in texts])
        found = [[] if None in made else made for made in found]
        own = [b"".join([links for _, links, _ in made]) for made in found]
        text = np.repeat(np.arange(len(own)), [len(links) // 8 for links in own])
        span = len(self.a_lengths) * self.b_size
        keys = np.sort(text * span + np.frombuffer(b"".join(own), np.int64))
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        times = np.diff(starts, append=len(keys))
        return found, *np.divmod(keys[starts], span), times


@lru_cache(maxsize=1)
def _aligner(byte_tokenizer: bytes, piece_model: bytes) -> Aligner:
    """The aligner of this Python process, so that its next task doesn't hold a second one."""
    return Aligner(byte_tokenizer, piece_model)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sums of the values between neighbouring bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


def _digest(written: list[bytes]) -> str:
    return hashlib.sha256(b"".join(written)[:-1]).hexdigest() if written else ""


def _files(docs: DataFrame, *paths: str):
    """A broadcast of the files' contents."""
    contents = []
    for path in paths:
        with open(path, "rb") as file:
            contents.append(file.read())
    return docs.sparkSession.sparkContext.broadcast(contents)


def aligned_tokens(
    docs: DataFrame, byte_tokenizer: str, piece_model: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Every text's tokens by both tokenizers, and where the groups end that cover the same bytes.

    Returns per row: id, a_ids and b_ids, and a_stops and b_stops: group k holds the tokens
    from stop k - 1 up to stop k.  Texts that are null or empty, or that either tokenizer
    doesn't give back byte for byte, have no tokens.
    """
    files = _files(docs, byte_tokenizer, piece_model)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = aligner.groups(part.column("text").to_pylist())
                texts, columns = np.concatenate([[0], found.texts]), {"id": part.column("id")}
                for side, ids, stops in (("a", found.a_ids, found.a_stops), ("b", found.b_ids, found.b_stops)):
                    tokens = np.concatenate([[0], stops])[texts]
                    own = stops - np.repeat(tokens[:-1], np.diff(texts))
                    for name, values, bounds in (("ids", ids, tokens), ("stops", own, texts)):
                        offsets = pa.array(bounds.astype(np.int32))
                        columns[f"{side}_{name}"] = pa.ListArray.from_arrays(offsets, pa.array(values.astype(np.int32)))
                yield pa.record_batch(columns)

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    lists = ", ".join(f"{side}_{name} array<int>" for side in "ab" for name in ("ids", "stops"))
    return texts.mapInArrow(align, f"id {kind}, {lists}").withColumnRenamed("id", id_column)


def pair_counts(links: DataFrame, b_size: int) -> DataFrame:
    """In how many rows each pair of tokens is linked, and whether none of its a token is in more.

    ``links`` holds each row's distinct links in the array ``pair``, as a's id times
    ``b_size`` plus b's id.  Returns pair, n_texts and best.
    """
    counted = links.select(F.explode("pair").alias("pair")).groupBy("pair").agg(F.count("*").alias("n_texts"))
    most = F.max("n_texts").over(Window.partitionBy(F.floor(F.col("pair") / b_size)))
    return counted.withColumn("best", F.col("n_texts") == most)


def _commonest(pairs: DataFrame, most: int) -> tuple[DataFrame, bool]:
    """The pairs in at least so many texts that there are no more than ``most`` of them; whether these are all."""
    sizes = pairs.groupBy(F.length(F.bin("n_texts")).alias("bits")).count().orderBy(F.desc("bits")).collect()
    least, total = 1 << 62, 0
    for row in sizes:
        total += row["count"]
        if total > most:
            return pairs.where(F.col("n_texts") >= least), False
        least = 1 << (row["bits"] - 1)
    return pairs, True


def _text_links(docs: DataFrame, byte_tokenizer: str, piece_model: str, id_column: str, text_column: str) -> DataFrame:
    """Per row: id, a row number, the numbers of tokens, groups and links, the groups' digest, and
    the distinct links (``pair``) with how often each occurs (``times``)."""
    files = _files(docs, byte_tokenizer, piece_model)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in text_slices(batch, "text"):
                found, text, pair, times = aligner.links(part.column("text").to_pylist())
                counts = [np.frombuffer(b"".join([own for _, _, own in made]), np.int32).reshape(-1, 3).sum(0) for made in found]
                n_a, n_b, n_groups = np.array(counts, np.int64).reshape(-1, 3).T
                bounds = np.searchsorted(text, np.arange(len(part) + 1))
                stops = pa.array(bounds.astype(np.int32))
                yield pa.record_batch(
                    {
                        "id": part.column("id"),
                        "row": row + np.arange(len(part)),
                        "n_a": n_a,
                        "n_b": n_b,
                        "n_groups": n_groups,
                        "n_links": _sums(times, bounds),
                        "groups_sha256": [_digest([written for written, _, _ in made]) for made in found],
                        "pair": pa.ListArray.from_arrays(stops, pa.array(pair)),
                        "times": pa.ListArray.from_arrays(stops, pa.array(times.astype(np.int32))),
                    }
                )
                row += len(part)

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    sums = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    return texts.mapInArrow(describe, f"id {kind}, row long, {sums}, pair array<long>, times array<int>")


def link_statistics(
    docs: DataFrame,
    byte_tokenizer: str,
    piece_model: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    known_pairs: int = KNOWN_PAIRS,
) -> DataFrame:
    """How the tokens of two tokenizers meet in every text, weighed by how common each meeting is.

    A link is an occurrence of a token of each tokenizer in one group; a pair's count is the
    number of rows that hold it linked.  Returns per row: id, n_a and n_b (tokens), n_groups,
    n_links, groups_sha256, n_best (links whose pair has the highest count of its a token, ties
    included) and count_sum (the pairs' counts over all links).  Texts that are null or
    empty, or that either tokenizer doesn't give back byte for byte, have no tokens: zeros and
    an empty digest.  Ids may be null or repeat; every row counts as a text of its own.

    Every text is encoded once; its links are stored, counted, and then meet their counts.
    Tasks look the ``known_pairs`` commonest pairs up by themselves.  Rarer ones, each of few
    texts, are joined with their counts.
    """
    spark = docs.sparkSession
    links_path, counts_path, rows_path = (scratch_path(spark, name) for name in ("links", "pairs", "rare-links"))
    _text_links(docs, byte_tokenizer, piece_model, id_column, text_column).write.parquet(links_path)
    links = spark.read.parquet(links_path)
    with open(piece_model, "rb") as file:
        pair_counts(links, len(piece_bytes(file.read()))).write.parquet(counts_path)
    counts = spark.read.parquet(counts_path)
    common, complete = _commonest(counts, known_pairs)
    common = common.select("pair", "n_texts", "best").toArrow().sort_by("pair")
    known = spark.sparkContext.broadcast([common[name].to_numpy() for name in common.column_names])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n_texts, best = known.value
        for batch in batches:
            for start in range(0, len(batch), WEIGHED_ROWS):
                part = batch.slice(start, WEIGHED_ROWS)
                lists = part.column("pair")
                bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
                pair, times = lists.flatten().to_numpy(), part.column("times").flatten().to_numpy().astype(np.int64)
                at = np.searchsorted(pairs, pair)
                at[at == len(pairs)] = 0
                hit = pairs[at] == pair if len(pairs) else np.zeros(len(pair), bool)
                weights = np.where(hit, times, 0)
                rare = pa.array(np.concatenate([[0], np.cumsum(~hit)])[bounds].astype(np.int32))
                yield pa.record_batch(
                    {
                        "row": part.column("row"),
                        **{name: part.column(name) for name in kept},
                        "n_best": _sums(weights * best[at] if len(pairs) else weights, bounds),
                        "count_sum": _sums(weights * n_texts[at] if len(pairs) else weights, bounds),
                        "pair": pa.ListArray.from_arrays(rare, pa.array(pair[~hit])),
                        "times": pa.ListArray.from_arrays(rare, pa.array(times[~hit])),
                    }
                )

    kept = ["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    fields = ", ".join(f"{name} {links.schema[name].dataType.simpleString()}" for name in kept)
    weighed = links.mapInArrow(weigh, f"row long, {fields}, n_best long, count_sum long, pair array<long>, times array<long>")
    if complete:
        return weighed.drop("row", "pair", "times").withColumnRenamed("id", id_column)
    weighed.write.parquet(rows_path)
    weighed = spark.read.parquet(rows_path)
    rare = weighed.select("row", F.inline(F.arrays_zip("pair", "times"))).join(counts, "pair")
    rare = rare.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("rare_best"),
        F.sum(F.col("times") * F.col("n_texts")).alias("rare_sum"),
    )
    whole = weighed.drop("pair", "times").join(rare, "row", "left")
    for name, other in (("n_best", "rare_best"), ("count_sum", "rare_sum")):
        whole = whole.withColumn(name, F.col(name) + F.coalesce(other, F.lit(0)))
    return whole.drop("row", "rare_best", "rare_sum").withColumnRenamed("id", id_column)
