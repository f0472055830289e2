"""Document fingerprints as Merkle trees over sections, paragraphs and sentences.

A fingerprint reads ``root:body``.  The body lists a short hash for every sentence; dots
join the sentences of a paragraph and slashes the paragraphs, so a blank line, which ends
a section, shows as a double slash.  The root hashes the hashes of the sections, which
hash those of their paragraphs.  Equal texts have equal roots; where roots differ, the
branches that differ show which places were edited.

Everything here is column expressions, so it runs inside Spark without any Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A sentence ends with its closing marks, or after so many characters without any.
SENTENCE = r"[^.!?]{1,64}[.!?]*|[.!?]+"
#: Hexadecimal digits of a sentence's hash.
HASH_DIGITS = 12


def _sentence_hash(sentence: Column) -> Column:
    return F.right(F.lpad(F.lower(F.hex(F.xxhash64(sentence))), 16, "0"), F.lit(HASH_DIGITS))


def _joint_hash(parts: Column) -> Column:
    return F.sha2(F.array_join(parts, ""), 256)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column; a null text counts as empty."""
    paragraphs = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n"),
        lambda paragraph: F.array_join(
            F.transform(F.regexp_extract_all(paragraph, F.lit(SENTENCE), F.lit(0)), _sentence_hash), "."
        ),
    )
    return with_root(F.array_join(paragraphs, "/"))


def with_root(body: Column) -> Column:
    """``root:body`` for a column of sentence hashes in the body's notation."""
    sections = F.transform(
        F.split(body, "//"),
        lambda section: _joint_hash(F.transform(F.split(section, "/"), lambda paragraph: F.sha2(paragraph, 256))),
    )
    return F.concat_ws(":", _joint_hash(sections), body)


def _sentences(printed: Column) -> Column:
    return F.array_distinct(F.split(F.translate(F.substring_index(printed, ":", -1), "/", "."), r"\."))


def likeness(a: Column, b: Column) -> Column:
    """How much two fingerprints have in common: 1 for equal ones, else the share of common sentences.

    Texts that differ only in the order or the repeats of their sentences stay just below 1.
    """
    mine, theirs = _sentences(a), _sentences(b)
    common = F.size(F.array_remove(F.array_intersect(mine, theirs), ""))
    every = F.size(F.array_remove(mine, "")) + F.size(F.array_remove(theirs, ""))
    return F.when(a == b, 1.0).otherwise(F.least(2.0 * common / F.greatest(every, F.lit(1)), every / (every + 1.0)))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _equal_start(a: Column, b: Column) -> Column:
    """How many leading elements two arrays share."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: F.coalesce(x != y, F.lit(True))), True)
    return F.when(differs > 0, differs - 1).otherwise(F.size(a)).cast("int")


def _paragraphs(sections: Column, start: Column, end: Column) -> Column:
    """The paragraphs of the sections but the first ``start`` and the last ``end``: number, and hashes with a count of repeats."""
    left = F.size(sections) - start - end
    skipped = F.size(F.split(F.array_join(F.slice(sections, F.lit(1), start), "//"), "/")) + 1
    first = F.when(start > 0, skipped).otherwise(0)
    texts = F.split(F.array_join(F.slice(sections, start + 1, left), "//"), "/")
    numbered = _let(
        F.struct(texts.alias("texts"), first.alias("first")),
        lambda all_: F.transform(
            all_["texts"],
            lambda text, at: F.struct(
                (all_["first"] + at).alias("number"),
                F.concat_ws("#", text, F.size(F.filter(F.slice(all_["texts"], F.lit(1), at), lambda other: other == text)).cast("string")).alias("key"),
            ),
        ),
    )
    return F.when(left > 0, numbered).otherwise(F.array().cast("array<struct<number:int,key:string>>"))


def _longest_rise(numbers: Column) -> Column:
    """A longest rising subsequence of distinct whole numbers.

    Each number goes on the first pile whose top is not below it.  Read backwards, one
    number of each pile gives the subsequence.
    """
    none = F.array().cast("array<int>")

    def deal(piles: Column, number: Column) -> Column:
        return _let(
            F.size(F.filter(piles["tops"], lambda top: top < number)),
            lambda pile: F.struct(
                F.concat(
                    F.slice(piles["tops"], F.lit(1), pile), F.array(number), F.slice(piles["tops"], pile + 2, F.size(piles["tops"]))
                ).alias("tops"),
                F.concat(piles["dealt"], F.array(F.struct(pile.alias("pile"), number.alias("number")))).alias("dealt"),
            ),
        )

    def pick(found: Column, card: Column) -> Column:
        fits = (card["pile"] == found["pile"]) & (card["number"] < found["below"])
        more = F.struct(
            (found["pile"] - 1).alias("pile"), card["number"].alias("below"), F.concat(found["rise"], F.array(card["number"])).alias("rise")
        )
        return F.when(fits, more).otherwise(found)

    start = F.struct(none.alias("tops"), F.array().cast("array<struct<pile:int,number:int>>").alias("dealt"))
    return _let(
        F.aggregate(numbers, start, deal),
        lambda piles: F.aggregate(
            F.reverse(piles["dealt"]),
            F.struct((F.size(piles["tops"]) - 1).alias("pile"), F.lit(2**31 - 1).alias("below"), none.alias("rise")),
            pick,
            lambda found: found["rise"],
        ),
    )


def paragraph_edits(before: Column, after: Column) -> Column:
    """What was done to a text's paragraphs, read off the fingerprints of two versions.

    An array of (change, old, new) with paragraph numbers from 0, one paragraph for each line:
    ``deleted`` with its old number, ``added`` (also for one more copy of a paragraph) with its
    new one, and ``moved`` with both, for as few paragraphs as explain the new order.  A
    rewritten paragraph is deleted and added.  Empty for equal fingerprints.

    Sections that both versions begin or end with are skipped as a whole; the blank line
    that sets off a skipped section goes with it.  The work grows with the square of the
    number of paragraphs in between.
    """

    def changes(old: Column, new: Column) -> Column:
        old_keys, new_keys = (F.transform(side, lambda paragraph: paragraph["key"]) for side in (old, new))
        return _let(
            F.struct(old.alias("old"), new.alias("new"), old_keys.alias("old_keys"), new_keys.alias("new_keys")),
            lambda sides: _let(
                F.transform(sides["new"], lambda paragraph: F.array_position(sides["old_keys"], paragraph["key"]).cast("int")),
                lambda found: _let(_longest_rise(F.filter(found, lambda at: at > 0)), lambda still: listed(sides, found, still)),
            ),
        )

    def listed(sides: Column, found: Column, still: Column) -> Column:
        change = lambda name, old, new: F.struct(F.lit(name).alias("change"), old.cast("int").alias("old"), new.cast("int").alias("new"))
        deleted = F.filter(sides["old"], lambda paragraph: ~F.array_contains(sides["new_keys"], paragraph["key"]))
        placed = F.filter(F.arrays_zip(sides["new"].alias("new"), found.alias("at")), lambda pair: ~F.array_contains(still, pair["at"]))
        return F.concat(
            F.transform(deleted, lambda paragraph: change("deleted", paragraph["number"], F.lit(None))),
            F.transform(
                placed,
                lambda pair: F.when(pair["at"] == 0, change("added", F.lit(None), pair["new"]["number"])).otherwise(
                    change("moved", F.get(sides["old"], pair["at"] - 1)["number"], pair["new"]["number"])
                ),
            ),
        )

    def compared(a: Column, b: Column) -> Column:
        start = _equal_start(a, b)
        end = F.least(_equal_start(F.reverse(a), F.reverse(b)), F.least(F.size(a), F.size(b)) - start)
        return _let(
            F.struct(start.alias("start"), end.alias("end")),
            lambda same: changes(_paragraphs(a, same["start"], same["end"]), _paragraphs(b, same["start"], same["end"])),
        )

    sections = (F.split(F.substring_index(printed, ":", -1), "//") for printed in (before, after))
    found = _let(F.struct(*(side.alias(name) for side, name in zip(sections, "ab"))), lambda both: compared(both["a"], both["b"]))
    return F.when(before == after, F.array().cast("array<struct<change:string,old:int,new:int>>")).otherwise(found)
