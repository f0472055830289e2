"""Operators on documents against brute force, on small made-up texts with odd rows."""

import hashlib
import math
from collections import Counter
from random import Random

import pytest

from cropscope.llm.components import components
from cropscope.llm.markov import score_texts
from cropscope.llm.merkle import fingerprint, likeness, paragraph_edits
from cropscope.llm.mixing import apportion, capped_shares, mix_sources
from cropscope.llm.neardup import near_duplicates
from cropscope.llm import markov
from cropscope.llm.toxicity import fit_toxicity, toxicity_score
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, id string"


def words_of(text):
    return (text or "").encode().lower().split()


def long_text(seed, count):
    """``count`` made-up words that depend on the seed."""
    digest = lambda k: hashlib.md5(f"{seed}-{k}".encode()).hexdigest()[:5]
    return " ".join(digest(k) for k in range(count))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, ties, nulls, empty and long texts; the last column's name clashes on purpose."""
    base = long_text("base", 60)
    changed = base.split()
    changed[30] = "other"
    chain = list(changed)
    chain[5], chain[55] = "another", "third"
    texts = {
        1: base, 2: base.upper(), 3: " ".join(changed), 4: " ".join(chain), 5: long_text("alone", 60), 6: None, 7: "",
        8: " \t\n", 9: "one two", 10: "ONE  two", 11: "one", 12: long_text("long", 30_000), 13: "é x y z w v", 14: "a a a a a a a",
        15: "a a a a a",
    }
    rows = [(k, text, None if k == 5 else "en", ["x", "y", None][k % 3], "clash") for k, text in texts.items()]
    rows += [(100 + k, base + " " + str(k), "en", "x", None) for k in range(40)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_near_duplicates_match_brute_force(docs):
    texts = {row.doc_id: words_of(row.text) for row in docs.collect()}
    sets = {k: {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for k, w in texts.items()}
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[k]] == group[k] for k in group):
            break
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert found == {k: (len(sets[k]), group[k], group[k] == k) for k in sets}


def test_components_of_a_chain_and_a_ring(spark):
    links = [(k, k + 1) for k in range(20)] + [(30, 31), (31, 32), (32, 30), (5, 5), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(1, 21)}, 31: 30, 32: 30}


def test_mix_takes_close_to_its_targets(docs):
    rows = mix_sources(docs).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mix_sources(docs.repartition(2)).collect()))
    sizes = {r.doc_id: len(words_of(r.text)) for r in docs.collect()}
    taken, target = Counter(), {}
    for row in rows:
        assert row["size"] == sizes[row.doc_id] and 0 <= row.taken <= 2 * row["size"]
        taken[row.source] += row.taken
        target[row.source] = row.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(abs(taken[s] - target[s]) <= 16 for s in target)


def test_shares_are_capped_and_shared_again():
    assert list(capped_shares(*map(__import__("numpy").array, ([3.0, 1, 2], [10.0, 100, 100])), 150, 2)) == pytest.approx([20, 130 / 3, 260 / 3])


def test_apportionment_matches_seat_by_seat():
    import numpy as np

    votes, most = np.array([53_000.0, 24_000, 23_000, 10, 0]), np.array([99, 99, 3, 99, 99])
    for seats in (0, 1, 7, 15, 40):
        won = [0] * 5
        for _ in range(seats):
            won[max(range(5), key=lambda k: (won[k] < most[k] and votes[k] > 0, votes[k] / (2 * won[k] + 1)))] += 1
        assert list(apportion(seats, votes, most)) == won


def test_likelihood_counts_and_baseline(docs):
    rows = {r.doc_id: r for r in score_texts(docs, "doc_id % 3 != 0").collect()}
    texts = {r.doc_id: [*words_of(r.text), None] for r in docs.collect()}
    counts = Counter(w for k, text in texts.items() if k % 3 for w in text)
    total, kinds = sum(counts.values()), len(counts)
    for k, text in texts.items():
        row = rows[k]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in text)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(text), sum(w in counts for w in text), total)
        assert row.base_score == pytest.approx(base)
        assert row.score < 0


def test_likelihoods_of_all_short_texts_sum_below_one(spark):
    lessons = spark.createDataFrame([(1, "a b a b"), (2, "b a"), (3, "c")], "doc_id long, text string")
    words = ["a", "b", "c", "new"]
    asked = ["", *words, *(f"{a} {b}" for a in words for b in words)]
    asked = spark.createDataFrame([(10 + k, text) for k, text in enumerate(asked)], lessons.schema)
    scores = score_texts(lessons.union(asked), "doc_id < 10").where("doc_id >= 10").collect()
    assert 0.3 < sum(10**row.score for row in scores) < 1


def test_rare_words_tell_registers_apart(spark, monkeypatch):
    """Made-up texts in two registers, whose words are all too rare for probabilities of their own."""
    monkeypatch.setattr(markov, "OWN_WORDS", 0)
    monkeypatch.setattr(markov, "PRIOR_WORDS", 10.0)
    word = lambda register, k: f"{register}{k % 5}{k % 5}{k % 5}{k}"
    rows = [(k, " ".join(word("ab"[k % 2], k * 7 + j * 3) for j in range(40))) for k in range(200)]
    one = " ".join(word("a", j) for j in range(100, 140))
    both = " ".join(word("ab"[j % 2], j) for j in range(100, 140))
    docs = spark.createDataFrame([*rows, (1000, one), (1001, both)], "doc_id long, text string")
    gain = {r.doc_id: r.score - r.base_score for r in score_texts(docs, "doc_id < 1000").where("doc_id >= 1000").collect()}
    assert gain[1000] > gain[1001] + 5


def test_fingerprints_show_equality_and_edits(spark):
    texts = ["One. Two.\nThree.", "One. Two.\nThree.", "One. Two.\nFour.", None, "", "x" * 1000, "\n\n"]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, text string")
    prints = [r[0] for r in rows.orderBy("k").select(fingerprint(F.col("text"))).collect()]
    assert prints[0] == prints[1] and prints[3] == prints[4] and len(set(prints)) == 5
    pairs = spark.createDataFrame([(prints[0], p) for p in prints], "a string, b string")
    likes = [r[0] for r in pairs.select(likeness(F.col("a"), F.col("b"))).collect()]
    assert likes == pytest.approx([1, 1, 2 / 3, 0, 0, 0, 0])
    assert pairs.select(paragraph_edits(F.col("a"), F.col("b"))).collect()[2][0] == [("deleted", 1, None), ("added", None, 1)]


def edits_of(spark, pairs):
    """The paragraph edits and the likeness of each pair of texts."""
    rows = spark.createDataFrame([(k, *pair) for k, pair in enumerate(pairs)], "k int, a string, b string")
    prints = rows.select("k", fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    found = prints.select("k", paragraph_edits(F.col("a"), F.col("b")).alias("edits"), likeness(F.col("a"), F.col("b")).alias("like"))
    return [([tuple(edit) for edit in r.edits], r.like) for r in found.orderBy("k").collect()]


def test_edits_name_deleted_moved_and_repeated_paragraphs(spark):
    pairs = [("A.\nB.\nC.", "A.\nC."), ("A.\nB.\nC.", "B.\nC.\nA."), ("A.", "A.\nA."), ("A.\n\nB.\n\nC.", "A.\n\nX.\n\nC."), ("A.", "A.")]
    found = edits_of(spark, pairs)
    assert [edits for edits, _ in found] == [
        [("deleted", 1, None)], [("moved", 0, 2)], [("added", None, 1)], [("deleted", 2, None), ("added", None, 2)], []
    ]
    assert all(like < 1 for _, like in found[:4]) and found[4][1] == 1


def test_edits_turn_one_text_into_the_other(spark):
    """Without the changed paragraphs both texts read alike, and only equal texts have no edits."""
    random = Random(3)
    text = lambda: "\n".join(random.choice(["", "A.", "B.", "C.", "D. E."]) for _ in range(random.randint(0, 9)))
    pairs = [(text(), text()) for _ in range(400)]
    for (a, b), (edits, like) in zip(pairs, edits_of(spark, pairs)):
        assert (a == b) == (not edits) == (like == 1), (a, b, edits)
        old, new = a.split("\n"), b.split("\n")
        assert all(old[i] == new[j] for change, i, j in edits if change == "moved")
        left = [[line for k, line in enumerate(lines) if line and k not in {edit[side] for edit in edits}] for lines, side in ((old, 1), (new, 2))]
        assert left[0] == left[1], (a, b, edits)


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts; "vile" and its inflections stand in for insults."""
    rows = []
    for k in range(600):
        words = long_text(k % 40, 30).split()
        if k % 5 == 0:
            words[k % 30] = "vile" + ["", "ness", "st"][k % 3]
        rows.append((k, " ".join(words), int(k % 5 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_toxicity_learns_words_and_scores_empty_texts(spark, labelled):
    model = fit_toxicity(labelled.drop("toxic"), labelled.where("doc_id % 4 != 0").select("doc_id", "toxic"))
    scores = labelled.where("doc_id % 4 = 0").select("toxic", toxicity_score(F.col("text"), model).alias("score")).collect()
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in scores) >= 0.97 * len(scores)
    odd = spark.createDataFrame([(None,), ("",), ("vilely",)], "text string")
    low, same, high = [r[0] for r in odd.coalesce(1).select(toxicity_score(F.col("text"), model)).collect()]
    assert low == same < 0.5 < high


def test_toxicity_without_labels_finds_nothing(labelled):
    model = fit_toxicity(labelled.drop("toxic"), labelled.where("false").select("doc_id", "toxic"))
    assert labelled.where(toxicity_score(F.col("text"), model) >= 0.5).count() == 0
