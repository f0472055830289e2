"""Phrases whose words belong together, mined level by level from a stored relation of word occurrences.

Every text is stored once as its words in order of their places.  Words of one piece of
text have adjoining places; between pieces a place stays empty.  Phrases of one more word
come from merging the relation with itself by place, counting groups of equal words, and
keeping only those groups whose shorter parts were frequent themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cropscope.llm.words import distinct_sorted, mix, text_slices, word_hashes, word_windows
from cropscope.session import scratch_path

#: Bits of the filter that tells frequent phrases.  A fuller filter lets more rare phrases
#: through to be counted, which costs time but changes no result.
FILTER_BITS = 1 << 27
#: Words handled at once.
SLICE_WORDS = 1 << 17
#: A task remembers so many words that it has spelled.
KEPT_WORDS = 1 << 20
#: Candidates of a language are first ranked in so many parts.
RANK_PARTS = 64

_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", 10, 11, 12, 13]] = True
_GAPS = _BREAKS.copy()
_GAPS[[9, 32]] = True
_SPACED = np.arange(256, dtype=np.uint8)
_SPACED[_GAPS] = 32


def word_places(texts: pa.Array, languages: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.LargeStringArray]:
    """Ids and places of all words in order, where each text's words begin, and the texts with plain spaces.

    A word's id covers its language.  Words that follow each other within a piece have
    adjoining places; a break between pieces leaves out at least one place.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    texts = pa.concat_arrays([texts, pa.array([""], pa.large_string())])  # a copy that begins at byte 0
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[: len(texts)]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: offsets[-1]]
    spaced = pa.LargeStringArray.from_buffers(len(texts) - 1, pa.py_buffer(offsets), pa.py_buffer(_SPACED[raw]))
    words, begins = word_hashes(spaced)
    inside = ~_GAPS[raw]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(raw)]
    starts[edges] = inside[edges]
    pieces = np.cumsum(_BREAKS[raw])[np.flatnonzero(starts)]
    known = {name: int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little") for name in set(languages.to_pylist())}
    salts = np.array([known[name] for name in languages.to_pylist()], np.uint64)
    return mix(words ^ np.repeat(salts, np.diff(begins))), np.arange(len(words)) + pieces, begins, spaced


def store_occurrences(docs: DataFrame) -> DataFrame:
    """The stored relation: per text its language, and the id of the word at each place, 0 where there is none."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words, places, begins, _ = word_places(part.column("text"), part.column("lang"))
                # Empty places hold 0; each text also ends with one.
                new_piece = np.flatnonzero(np.diff(places, prepend=places[:1]) > 1)
                gaps = np.concatenate([new_piece, begins[1:]])
                placed = np.insert(words, gaps, 0)
                ends = begins[1:] + np.searchsorted(new_piece, begins[1:]) + np.arange(1, len(begins))
                offsets = pa.array(np.concatenate([[0], ends]).astype(np.int32))
                yield pa.record_batch([part.column("lang"), pa.ListArray.from_arrays(offsets, pa.array(placed.view(np.int64)))], ["lang", "words"])

    path = scratch_path(docs.sparkSession, "occurrences")
    docs.mapInArrow(scan, "lang string, words array<long>").write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def _columns(size: int) -> list[str]:
    return [f"word_{k}" for k in range(1, size + 1)]


def phrase_filter(phrases: DataFrame, size: int) -> Callable[[np.ndarray], np.ndarray]:
    """A test for phrase hashes that every phrase of the table passes, and few others do.

    Its size is fixed, whatever the table's.
    """
    shift = np.uint64(64 - (FILTER_BITS.bit_length() - 1))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = np.column_stack([column.to_numpy() for column in batch.columns]).ravel().view(np.uint64)
            keys, _ = word_windows(words, np.arange(0, len(words) + 1, size), size)
            bits = distinct_sorted(keys >> shift)
            starts = np.flatnonzero(np.diff(bits >> np.uint64(6), prepend=np.uint64(2**64 - 1)))
            if len(bits):
                ones = np.left_shift(np.uint64(1), bits & np.uint64(63))
                yield pa.record_batch([(bits[starts] >> np.uint64(6)).view(np.int64), np.bitwise_or.reduceat(ones, starts).view(np.int64)], ["at", "bits"])

    marked = phrases.select(_columns(size)).mapInArrow(mark, "at long, bits long").groupBy("at").agg(F.expr("bit_or(bits)").alias("bits")).toArrow()
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[marked["at"].to_numpy()] = marked["bits"].to_numpy()
    shared = phrases.sparkSession.sparkContext.broadcast(table)

    def passes(keys: np.ndarray) -> np.ndarray:
        bits = keys >> shift
        found = shared.value.view(np.uint64)[(bits >> np.uint64(6)).view(np.int64)]
        return (found >> (bits & np.uint64(63))) & np.uint64(1) == 1

    return passes


def frequent_phrases(occurrences: DataFrame, size: int, least: int, shorter: DataFrame | None) -> DataFrame:
    """Phrases of ``size`` words that occur at least ``least`` times, with their number ``n``.

    Single words also come with their language.  Only phrases are counted whose first and last ``size - 1`` words are in ``shorter``.
    """
    passes = phrase_filter(shorter, size - 1) if shorter else None

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = np.frombuffer(batch.column("words").buffers()[1], np.int32)[: len(batch) + 1].astype(np.int64)
            begin = 0
            while begin < len(batch):
                end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + SLICE_WORDS, "right")) - 1)
                part = batch.slice(begin, end - begin)
                words = part.column("words").flatten().to_numpy().view(np.uint64)
                bounds, begin = offsets[begin : end + 1] - offsets[begin], end
                starts = np.flatnonzero(words)
                if passes:
                    keys, at = word_windows(words, bounds, size - 1)
                    frequent = np.zeros(len(words) + 1, bool)
                    empty = np.concatenate([[0], np.cumsum(words == 0)])
                    frequent[at] = passes(keys) & (empty[at + size - 1] == empty[at])
                    _, starts = word_windows(words, bounds, size)
                    starts = starts[frequent[starts] & frequent[starts + 1]]
                found = {name: words[starts + k].view(np.int64) for k, name in enumerate(_columns(size))}
                if not passes:
                    found["lang"] = part.column("lang").take(pa.array(np.searchsorted(bounds, starts, "right") - 1))
                yield pa.record_batch(found)

    columns = [*_columns(size), *([] if passes else ["lang"])]
    kinds = ", ".join(f"{name} {'string' if name == 'lang' else 'long'}" for name in columns)
    found = occurrences.select("words", "lang").mapInArrow(extend, kinds)
    path = scratch_path(occurrences.sparkSession, f"phrases-{size}")
    found.groupBy(columns).agg(F.count("*").alias("n")).where(F.col("n") >= least).write.parquet(path)
    return occurrences.sparkSession.read.parquet(path)


def spelled_words(docs: DataFrame, words: DataFrame) -> DataFrame:
    """The spelling of the word ids in column ``word_1``; other ids may come along."""
    passes = phrase_filter(words, 1)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        told = np.empty(0, np.uint64)
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids, _, begins, spaced = word_places(part.column("text"), part.column("lang"))
                new, first = np.unique(ids, return_index=True)
                keep = passes(word_windows(new, np.array([0, len(new)]), 1)[0]) if len(new) else np.empty(0, bool)
                keep &= ~np.isin(new, told)
                new, first = new[keep], first[keep]
                if not len(new):
                    continue
                told = np.concatenate([told if len(told) < KEPT_WORDS else told[:0], new])
                text = np.searchsorted(begins, first, "right") - 1
                split: dict[int, list[str]] = {}
                for k in text.tolist():
                    if k not in split:
                        split[k] = [word for word in spaced[k].as_py().split(" ") if word]
                spelled = [split[k][at] for k, at in zip(text.tolist(), (first - begins[text]).tolist())]
                small = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
                yield pa.record_batch([new.view(np.int64), pa.array([word.translate(small) for word in spelled])], ["id", "word"])

    return docs.mapInArrow(spell, "id long, word string").dropDuplicates(["id"])


def _scored(phrases: DataFrame, candidates: DataFrame) -> DataFrame:
    """Each candidate with its lowest-scoring cut: columns words, a, l, r and score."""
    count = phrases.select(F.col("words").alias("part"), "n")
    cuts = candidates.select("words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": F.slice("words", F.lit(1), F.col("k")), "right": F.slice("words", F.col("k") + 1, F.size("words"))})
    cuts = cuts.join(count.withColumnsRenamed({"part": "left", "n": "l"}), "left").join(count.withColumnsRenamed({"part": "right", "n": "r"}), "right")
    wide = {name: F.col(name).cast("decimal(16,0)") for name in "alr"}
    score = F.expr("(1000000 * wide_a * wide_a) div (wide_l * wide_r)")
    cuts = cuts.withColumns({f"wide_{name}": value for name, value in wide.items()}).withColumn("score", score)
    lowest = cuts.groupBy("words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return lowest.select("words", "a", "cut.l", "cut.r", "cut.score")


def _apart(candidates: DataFrame, share: int) -> DataFrame:
    """Candidates without those that occur mostly, in ``share`` % of cases or more, inside one longer candidate."""
    longer = candidates.where(F.size("words") > 2)
    spans = F.expr("flatten(transform(sequence(2, size(words) - 1), w -> transform(sequence(1, size(words) - w + 1), k -> slice(words, k, w))))")
    inner = longer.select(F.explode(spans).alias("words"), F.col("n").alias("inside")).groupBy("words").agg(F.max("inside").alias("inside"))
    kept = candidates.join(inner, "words", "left")
    return kept.where(F.coalesce(100 * F.col("inside") < share * F.col("n"), F.lit(True))).select("words", "n")


def collocations(
    docs: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    max_words: int = 3,
    least: int = 10,
    inside_percent: int = 50,
    top: int = 2000,
) -> DataFrame:
    """The phrases of each language whose words keep together most.

    A to Z count as lower case.  Texts are cut into pieces at ``.,;:!?`` and line breaks, and
    pieces into words at spaces and tabs.  Candidates are phrases of 2 to ``max_words`` words
    that occur ``a >= least`` times.  Cut in two, a phrase scores floor(1000000 * a * a / (l * r)),
    l and r being the numbers of times its halves occur; its lowest cut counts, of equal ones
    the first.  Candidates of which ``inside_percent`` % or more lie within a longer candidate
    are dropped.

    Returns lang, rank, phrase, a, l, r, n (words of the language) and score: the first ``top``
    of each language by score, then a, then phrase.  A null language counts as ``und``, null
    texts are empty, and repeated rows count each time.
    """
    spark: SparkSession = docs.sparkSession
    texts = docs.select(F.col(text_column).alias("text"), F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"))
    occurrences = store_occurrences(texts)
    levels = [frequent_phrases(occurrences, 1, least, None)]
    for size in range(2, max_words + 1):
        levels.append(frequent_phrases(occurrences, size, least, levels[-1]))
    listed = [level.select(F.array(_columns(k)).alias("words"), "n") for k, level in enumerate(levels, 1)]
    phrases = listed[0]
    for level in listed[1:]:
        phrases = phrases.union(level)
    scored = _scored(phrases, _apart(phrases.where(F.size("words") > 1), inside_percent))
    languages = levels[0].select(F.col("word_1").alias("first"), "lang")
    scored = scored.withColumn("first", F.element_at("words", 1)).join(languages, "first").drop("first")
    best, part = [F.desc("score"), F.desc("a")], F.pmod(F.xxhash64("words"), F.lit(RANK_PARTS))
    # Phrases that tie with the last place stay until their spelling decides.
    for groups in (["lang", "part"], ["lang"]):
        place = F.rank().over(Window.partitionBy(*groups).orderBy(*best))
        scored = scored.withColumn("part", part).withColumn("place", place).where(F.col("place") <= top).drop("part", "place")
    leading_path = scratch_path(spark, "leading")
    scored.write.parquet(leading_path)
    leading = spark.read.parquet(leading_path)

    places = leading.select("words", F.posexplode("words").alias("k", "id"))
    words = spelled_words(texts, places.select(F.col("id").alias("word_1")).distinct())
    in_order = F.sort_array(F.collect_list(F.struct("k", "word")))
    spelled = places.join(words, "id").groupBy("words").agg(F.array_join(F.transform(in_order, lambda w: w["word"]), " ").alias("phrase"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(*best, "phrase")).cast("long")
    ranked = leading.join(spelled, "words").withColumn("rank", place).where(F.col("rank") <= top)
    totals = occurrences.groupBy("lang").agg(F.sum(F.size(F.filter("words", lambda word: word != 0))).cast("long").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
