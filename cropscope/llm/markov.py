"""Text likelihood under a hidden Markov model of words.

Hidden states settle into what the corpus mixes, such as its languages and registers.
The commonest words have their own emission probabilities in every state.  All others
fall into classes by their first bytes, which have such probabilities too; within its
class each word has its share by corpus count.  So the model's size is bounded while
every word of the corpus keeps its exact count.

1. Words are counted over all training texts.
2. Baum-Welch: tasks run forward-backward over their texts, expected counts are summed
   across tasks, and the driver re-estimates the model.  The states start from a small
   sample; then rounds over all training texts follow until their likelihood settles.
3. The scaled forward recursion gives the exact likelihood of every whole text; the counts
   of rare words join in by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropscope.llm.words import text_slices, word_forms
from cropscope.session import reliable_checkpoint

STATES = 8
#: Words with emission probabilities of their own: the commonest, ties by hash.
OWN_WORDS = 1 << 16
#: Classes of all other words, by a hash of so many leading bytes.
CLASSES, CLASS_BYTES = 1 << 12, 4
#: Texts that the states start from, and rounds over them.
SAMPLE_TEXTS, SAMPLE_ROUNDS = 2000, 12
#: Rounds over all training texts end when one raises their log likelihood by no more than this part.
LEAST_GAIN = 0.001
#: In training, pieces of so many words of a long text run side by side, each from the state that the one before leaves.
PIECE_WORDS = 1024
#: Count that every word has besides its real one, as in add-constant smoothing.
EXTRA = 0.1
#: Each state starts out with so many words spread like the corpus.
PRIOR_WORDS = 5000.0
#: Word hashes gathered before they are counted.
COUNTED_AT_ONCE = 1 << 21
#: Symbols of texts that go through the recursions in step, in training and in scoring.  A step costs nearly the same
#: for few texts as for many, but training keeps every step of them in memory.
TRAINED_AT_ONCE, SCORED_AT_ONCE = 1 << 18, 1 << 20


@dataclass(frozen=True)
class MarkovModel:
    """Symbols are the own words in hash order, then the classes of rare words, then the end."""

    words: np.ndarray
    counts: np.ndarray
    start: np.ndarray
    moves: np.ndarray
    emissions: np.ndarray

    def symbols(self, hashes: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """The symbol of each word."""
        rare = len(self.words) + classes
        if not len(self.words):
            return rare
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, rare)


def _classed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and classes of all words in order, and where each text's words begin."""
    (hashes, stems), offsets = word_forms(texts, (CLASS_BYTES,))
    return hashes, (stems % np.uint64(CLASSES)).astype(np.int64), offsets


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, class, count) rows, counted within the task first."""

    def counted(parts: list[np.ndarray], kinds: list[np.ndarray]) -> pa.RecordBatch:
        hashes = np.concatenate(parts)
        order = np.argsort(hashes)
        ranked = hashes[order]
        begins = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
        return pa.record_batch(
            {
                "word": ranked[begins].view(np.int64),
                "class": np.concatenate(kinds)[order[begins]],
                "count": np.diff(np.append(begins, len(ranked))),
            }
        )

    parts, kinds = [], []
    for batch in batches:
        for part in text_slices(batch, "text"):
            hashes, classes, _ = _classed_words(part.column("text"))
            if len(hashes):
                parts.append(hashes)
                kinds.append(classes.astype(np.int16))
            if sum(map(len, parts)) > COUNTED_AT_ONCE:
                yield counted(parts, kinds)
                parts, kinds = [], []
    if parts:
        yield counted(parts, kinds)


def _sequences(model: MarkovModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of all texts with an end after each, offsets per text, and the word hashes."""
    hashes, classes, offsets = _classed_words(texts)
    ends = offsets[1:] + np.arange(len(texts))
    symbols = np.full(len(hashes) + len(texts), len(model.words) + CLASSES)
    inner = np.ones(len(symbols), bool)
    inner[ends] = False
    symbols[inner] = model.symbols(hashes, classes)
    return symbols, np.concatenate([[0], ends + 1]), hashes


def _gathered(model: MarkovModel, batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]]:
    """All rows in groups of about ``size`` symbols: the columns besides the text, and what ``_sequences`` gives."""

    def joined() -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
        symbols, offsets, hashes = zip(*found)
        lengths = np.concatenate([np.diff(part) for part in offsets])
        return pa.Table.from_batches(rows), np.concatenate(symbols), np.concatenate([[0], np.cumsum(lengths)]), np.concatenate(hashes)

    rows, found = [], []
    for part in (part for batch in batches for part in text_slices(batch, "text")):
        rows.append(part.select([name for name in part.schema.names if name != "text"]))
        found.append(_sequences(model, part.column("text")))
        if sum(len(symbols) for symbols, _, _ in found) >= size:
            yield joined()
            rows, found = [], []
    if rows:
        yield joined()


def log_likelihoods(model: MarkovModel, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """log10 probability of each symbol sequence: the scaled forward recursion, all texts in step."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    begins, running = offsets[:-1][order], np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
    emissions = np.ascontiguousarray(model.emissions.T)
    total = np.zeros(len(lengths))
    ahead = np.tile(model.start, (len(lengths), 1))
    for step, count in enumerate(running):
        state = ahead[:count] * emissions[symbols[begins[:count] + step]]
        scale = state.sum(axis=1)
        total[:count] += np.log10(scale)
        ahead = (state / scale[:, None]) @ model.moves
    result = np.empty(len(lengths))
    result[order] = total
    return result


def _joints(model: MarkovModel, symbols: np.ndarray, begins: np.ndarray, lengths: np.ndarray, opening: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each piece is given by its text: the state expected at its start, and how likely each such state makes all after its end.

    Pieces come in text order.  Each one's effect on the state is a matrix; these are
    multiplied forwards and backwards along the text.
    """
    ahead, after = np.tile(model.start, (len(begins), 1)), np.ones((len(begins), STATES))
    joined = np.flatnonzero(~opening)
    chained = np.union1d(joined - 1, joined)
    chained = chained[np.argsort(-lengths[chained], kind="stable")]
    running = np.searchsorted(-lengths[chained], -np.arange(lengths[chained].max(initial=0)), "left")
    effects = np.tile(np.eye(STATES), (len(chained), 1, 1))
    emissions = np.ascontiguousarray(model.emissions.T)
    for step, count in enumerate(running):
        here = emissions[symbols[begins[chained[:count]] + step]]
        moved = (effects[:count] * here[:, None, :]) @ model.moves
        effects[:count] = moved / moved.sum(axis=(1, 2), keepdims=True)
    effect = dict(zip(chained.tolist(), effects))
    for k in joined.tolist():
        ahead[k] = ahead[k - 1] @ effect[k - 1]
        ahead[k] /= ahead[k].sum()
    for k in joined[::-1].tolist():
        after[k - 1] = effect[k] @ after[k]
        after[k - 1] /= after[k - 1].sum()
    return ahead, after


def expected_counts(model: MarkovModel, symbols: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Forward-backward over whole sequences: expected starts, moves and emissions, and the log likelihood."""
    pieces = -(-np.diff(offsets) // PIECE_WORDS)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begins = np.repeat(offsets[:-1], pieces) + nth * PIECE_WORDS
    lengths = np.minimum(np.repeat(offsets[1:], pieces) - begins, PIECE_WORDS)
    ahead, after = _joints(model, symbols, begins, lengths, nth == 0)
    order = np.argsort(-lengths, kind="stable")
    rank = np.argsort(order)
    joined = np.flatnonzero(nth > 0)
    earlier, later_pieces = rank[joined - 1], rank[joined]
    begins, lengths, opening, ahead, after = begins[order], lengths[order], nth[order] == 0, ahead[order], after[order]
    running = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), "left")
    emissions = np.ascontiguousarray(model.emissions.T)
    # One array holds all steps: first the states reached, then, on the way back, the states expected.
    bounds = np.concatenate([[0], np.cumsum(running)])
    states, where, seen, reached = np.empty((bounds[-1], STATES)), np.empty(bounds[-1], np.int64), [], 0.0
    last = np.empty((len(begins), STATES))
    for step, count in enumerate(running):
        state, at = states[bounds[step] : bounds[step + 1]], where[bounds[step] : bounds[step + 1]]
        np.take(symbols, begins[:count] + step, out=at)
        here = emissions[at]
        np.multiply(ahead[:count], here, out=state)
        scale = state @ np.ones((STATES, 1))
        state /= scale
        here /= scale
        seen.append(here)
        reached += np.log(scale).sum()
        last[:count] = state
        ahead = state @ model.moves
    # Behind a text's end everything is equally likely; behind another piece stands the rest of the text.
    ends = np.ones((len(begins), STATES))
    ends[earlier] = after[earlier] @ model.moves.T
    ends /= (last * ends).sum(axis=1, keepdims=True)
    moves = np.zeros((STATES, STATES))
    behind = np.ones((0, STATES))
    for step in range(len(running) - 1, -1, -1):
        state, back = states[bounds[step] : bounds[step + 1]], behind
        if len(behind):
            later = behind * seen.pop()
            moves += state[: len(later)].T @ later
            back = later @ model.moves.T
        behind = ends[: running[step]].copy()
        behind[: len(back)] = back
        state *= behind
    moves += last[earlier].T @ (behind * seen[0])[later_pieces]
    emitted = np.stack([np.bincount(where, states[:, s], minlength=model.emissions.shape[1]) for s in range(STATES)])
    return states[: len(begins)][opening].sum(axis=0), moves * model.moves, emitted, reached


def _round(texts: DataFrame, model: MarkovModel, usual: np.ndarray) -> tuple[MarkovModel, float]:
    """One Baum-Welch round over all rows of ``texts``, and their log likelihood under the model before it."""
    shared = texts.sparkSession.sparkContext.broadcast(model)
    size = len(usual)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, totals, reached = shared.value, np.zeros((STATES, size + 1 + STATES)), 0.0
        for _, symbols, offsets, _ in _gathered(known, batches, TRAINED_AT_ONCE):
            start, moves, emitted, gained = expected_counts(known, symbols, offsets)
            reached += gained
            totals += np.hstack([emitted, start[:, None], moves])
        rows = np.flatnonzero(totals.any(axis=0))
        likelihoods = np.zeros(len(rows))
        likelihoods[:1] = reached
        columns = {f"s{k}": totals[k, rows].astype(np.float32) for k in range(STATES)}
        yield pa.record_batch({"at": rows, "reached": likelihoods, **columns})

    columns = [f"s{k}" for k in range(STATES)]
    summed = (
        texts.select("text")
        .mapInArrow(expect, "at long, reached double, " + ", ".join(f"{c} float" for c in columns))
        .groupBy("at")
        .agg(*[F.sum(c).alias(c) for c in ["reached", *columns]])
        .toArrow()
    )
    shared.destroy()
    totals = np.zeros((STATES, size + 1 + STATES))
    totals[:, np.asarray(summed["at"])] = np.stack([np.asarray(summed[c]) for c in columns])
    emitted, start, moves = totals[:, :size] + PRIOR_WORDS * usual, totals[:, size] + 1, totals[:, size + 1 :] + 1
    better = replace(
        model,
        start=start / start.sum(),
        moves=moves / moves.sum(axis=1, keepdims=True),
        emissions=emitted / emitted.sum(axis=1, keepdims=True),
    )
    return better, float(np.asarray(summed["reached"]).sum())


def _settled(texts: DataFrame, model: MarkovModel, usual: np.ndarray) -> MarkovModel:
    """Baum-Welch rounds over all rows of ``texts`` until their likelihood settles."""
    model, before = _round(texts, model, usual)
    while True:
        model, reached = _round(texts, model, usual)
        if reached - before <= LEAST_GAIN * abs(before):
            return model
        before = reached


def score_texts(
    docs: DataFrame, training: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Exact log10 likelihood of every text, beside an add-constant word-frequency baseline.

    ``training`` is a SQL condition on the columns of ``docs``; only rows that meet it
    teach.  Returns per row: the id, n_tokens (words and the end), n_known (tokens seen in
    training), train_tokens, base_score and score.  A null or empty text is just an end.
    Without training texts every word is as new as any other.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.expr(training).alias("teaches"))
    lessons = texts.where("teaches")
    counts = reliable_checkpoint(
        lessons.select("text").mapInArrow(_count_words, "word long, class short, count long").groupBy("word", "class").agg(F.sum("count").alias("count"))
    )
    words, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    ends = lessons.count()
    tokens, kinds = words + ends, distinct + (ends > 0)

    common = counts.orderBy(F.desc("count"), "word").limit(OWN_WORDS).toArrow()
    hashes = np.asarray(common["word"]).view(np.uint64)
    order = np.argsort(hashes)
    own, own_counts = hashes[order], np.asarray(common["count"])[order].astype(np.float64)
    # Per class, the count and the number of its rare words.
    held = counts.groupBy("class").agg(F.sum("count").alias("count"), F.count("*").alias("words")).toArrow()
    rare_count, rare_kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    rare_count[np.asarray(held["class"])], rare_kinds[np.asarray(held["class"])] = held["count"], held["words"]
    own_classes = np.asarray(common["class"])
    rare_count -= np.bincount(own_classes, np.asarray(common["count"]), minlength=CLASSES)
    rare_kinds -= np.bincount(own_classes, minlength=CLASSES)
    # The classes share one extra, so that empty ones do not outweigh a small corpus.
    usual = np.concatenate([own_counts + EXTRA, rare_count + EXTRA / CLASSES, [ends + EXTRA]])
    usual /= usual.sum()
    random = np.random.default_rng(0)
    emissions = usual * random.uniform(0.5, 1.5, (STATES, len(usual)))
    moves = np.full((STATES, STATES), 0.05 / (STATES - 1)) + np.eye(STATES) * (0.95 - 0.05 / (STATES - 1))
    model = MarkovModel(
        own, own_counts, np.full(STATES, 1 / STATES), moves, emissions / emissions.sum(axis=1, keepdims=True)
    )
    chosen = lessons.select("id", F.xxhash64("id").alias("place")).orderBy("place", "id").limit(SAMPLE_TEXTS)
    sample = reliable_checkpoint(lessons.join(F.broadcast(chosen), "id").select("text"))
    for _ in range(SAMPLE_ROUNDS):
        model, _ = _round(sample, model, usual)
    model = _settled(lessons, model, usual)

    shared = docs.sparkSession.sparkContext.broadcast(model)
    # What a rare word has of its class: its count and the extra, over those of all its rare words and one unseen.
    class_logs = np.concatenate([np.zeros(len(own)), np.log10(rare_count + EXTRA * (rare_kinds + 1)), [0.0]])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        logs = np.concatenate([np.log10(known.counts + EXTRA), np.zeros(CLASSES), [np.log10(ends + EXTRA)]])
        for rows, symbols, offsets, hashes in _gathered(known, batches, SCORED_AT_ONCE):
            rare = symbols[symbols < len(known.words) + CLASSES] >= len(known.words)
            word_offsets = offsets - np.arange(len(offsets))
            own_part, class_part = (np.concatenate([[0.0], np.cumsum(part[symbols])])[offsets] for part in (logs, class_logs))
            rare_before = np.concatenate([[0], np.cumsum(rare)])[word_offsets]
            yield pa.record_batch(
                {
                    "id": rows.column("id").combine_chunks(),
                    "row": rows.column("row").combine_chunks(),
                    "n_tokens": np.diff(offsets),
                    "forward": log_likelihoods(known, symbols, offsets) - np.diff(class_part),
                    "own_part": np.diff(own_part),
                    "rare": pa.ListArray.from_arrays(pa.array(rare_before, pa.int32()), pa.array(hashes[rare].view(np.int64))),
                }
            )

    kind = texts.schema["id"].dataType.simpleString()
    scored = reliable_checkpoint(
        texts.select("id", "text", F.monotonically_increasing_id().alias("row")).mapInArrow(
            score, f"id {kind}, row long, n_tokens long, forward double, own_part double, rare array<long>"
        )
    )
    met = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(counts, "word", "left")
        .groupBy("row")
        .agg(F.sum(F.log10(F.coalesce("count", F.lit(0)) + EXTRA)).alias("rare_part"), F.count("count").alias("rare_known"))
    )
    rare_words = F.size("rare")
    rare_part = F.coalesce("rare_part", F.lit(0.0))
    base_total = float(np.log10(tokens + EXTRA * (kinds + 1)))
    unknown_end = 0 if ends else 1
    return scored.join(met, "row", "left").select(
        F.col("id").alias(id_column),
        "n_tokens",
        (F.col("n_tokens") - rare_words + F.coalesce("rare_known", F.lit(0)) - unknown_end).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("own_part") + rare_part - F.col("n_tokens") * base_total).alias("base_score"),
        (F.col("forward") + rare_part).alias("score"),
    )
