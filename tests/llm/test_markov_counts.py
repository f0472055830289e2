"""Expected counts of the hidden Markov model against a plain forward-backward loop."""

import numpy as np
import pyarrow as pa
import pytest

from cropscope.llm import markov, words
from cropscope.llm.markov import STATES, MarkovModel, expected_counts, log_likelihoods

SYMBOLS = 30


def plain_counts(model, symbols, offsets):
    """Forward-backward, one text and one symbol at a time."""
    start, moves, emitted, reached = np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((STATES, SYMBOLS)), 0.0
    for begin, end in zip(offsets[:-1], offsets[1:]):
        text, ahead, forward, scales = symbols[begin:end], model.start, [], []
        for symbol in text:
            state = ahead * model.emissions[:, symbol]
            scales.append(state.sum())
            forward.append(state / state.sum())
            ahead = forward[-1] @ model.moves
        behind = np.ones(STATES)
        for k in range(len(text) - 1, -1, -1):
            emitted[:, text[k]] += forward[k] * behind
            if k:
                later = behind * model.emissions[:, text[k]] / scales[k]
                moves += model.moves * np.outer(forward[k - 1], later)
                behind = model.moves @ later
        start += forward[0] * behind
        reached += np.log(scales).sum()
    return start, moves, emitted, reached


@pytest.mark.parametrize("piece", [1, 7, 64, 1024])
def test_long_texts_count_as_a_whole(monkeypatch, piece):
    monkeypatch.setattr(markov, "PIECE_WORDS", piece)
    random = np.random.default_rng(5)
    rows = lambda *shape: random.dirichlet(np.full(shape[-1], 0.5), shape[:-1])
    model = MarkovModel(np.empty(0, np.uint64), np.empty(0), rows(STATES), rows(STATES, STATES), rows(STATES, SYMBOLS) * 0.99 + 0.01 / SYMBOLS)
    offsets = np.cumsum([0, 1, 3000, 64, 65, 1, 1024, 700, 1025])
    symbols = random.integers(0, SYMBOLS, offsets[-1])
    found = expected_counts(model, symbols, offsets)
    for ours, plain in zip(found, plain_counts(model, symbols, offsets)):
        assert ours == pytest.approx(plain, rel=1e-8, abs=1e-8)
    assert found[3] == pytest.approx(log_likelihoods(model, symbols, offsets).sum() * np.log(10))


def test_slices_of_text_share_a_recursion(monkeypatch):
    monkeypatch.setattr(words, "SLICE_BYTES", 16)
    texts = ["a b c", "", None, "b " * 30, "c a", "a"] * 3
    model = MarkovModel(np.empty(0, np.uint64), np.empty(0), *(np.ones(shape) for shape in (STATES, (STATES, STATES), (STATES, 1))))
    batch = pa.record_batch({"id": range(len(texts)), "text": texts})
    (rows, symbols, offsets, hashes), = markov._gathered(model, [batch], 1000)
    whole = markov._sequences(model, batch.column("text"))
    assert rows.to_pydict() == {"id": list(range(len(texts)))}
    assert all((ours == plain).all() for ours, plain in zip((symbols, offsets, hashes), whole))
    assert len(list(markov._gathered(model, [batch.select(["text"])], 1))) > 3
