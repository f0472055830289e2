"""Phrase mining against a plain count of every phrase."""

import random
import re
from collections import Counter, defaultdict

import pytest

from cropscope.llm import collocations as mined
from cropscope.llm.collocations import collocations

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain(rows, max_words=3, least=10, top=2000):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, max_words + 1):
                for k in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[k : k + size])] += 1
    for lang, count in counts.items():
        candidates = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        found = []
        for phrase, a in candidates.items():
            spans = lambda longer: any(longer[k : k + len(phrase)] == phrase for k in range(len(longer) - len(phrase) + 1))
            if any(len(other) > len(phrase) and 100 * b >= 50 * a and spans(other) for other, b in candidates.items()):
                continue
            cuts = [(1_000_000 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, totals[lang], -score


def made_rows(count):
    """Texts of a few words that often follow each other, with all kinds of breaks between them."""
    choose = random.Random(7)
    words = ["New", "york", "city", "of", "the", "É", "é", "a b", "日本", "x", "y"]
    gaps = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", " ! ", "\x0b"]
    for _ in range(count):
        text = "".join(choose.choice(["New York city", *words]) + choose.choice(gaps) for _ in range(choose.randint(0, 60)))
        yield text, choose.choice(["en", "en", "fr", None, "und"])


@pytest.mark.parametrize(("max_words", "top", "filter_bits"), [(3, 2000, 1 << 27), (4, 15, 64), (2, 3, 1 << 27)])
def test_collocations_equal_plain_counts(spark, monkeypatch, max_words, top, filter_bits):
    monkeypatch.setattr(mined, "FILTER_BITS", filter_bits)  # the smallest lets rare phrases through, too
    rows = [*made_rows(300), (None, "en"), ("", None), ("of the " * 40_000, "long"), (". , !", "de")]
    docs = spark.createDataFrame([(*row, 1, 2) for row in rows], "text string, lang string, n int, words int").repartition(4)
    found = [tuple(r) for r in collocations(docs, max_words=max_words, top=top).collect()]
    assert sorted(found) == sorted(plain(rows, max_words, top=top))
    assert len(found) > 5


def test_tables_without_phrases(spark):
    docs = spark.createDataFrame([("a b c", "en"), (None, None)], "text string, lang string")
    assert collocations(docs).collect() == [] and collocations(docs.where("false")).collect() == []
