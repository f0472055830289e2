"""Byte-level tokens and tokenizer alignment against the original libraries and plain loops."""

import hashlib
import json
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from cropscope.llm.alignment import aligned_tokens, common_ends, link_statistics
from cropscope.llm.byte_bpe import SPLIT_PATTERN, BytePairs, decode_bytes, encode_bytes, read_ranks
from cropscope.llm.spaced import distinct_parts

#: Bits of which odd texts are made: white space of all kinds, letters with accents, signs, control strings.
BITS = ["a", "b", "th", "e", " ", "  ", "\n", " \t", "=", "====", "é", "日", "🎉", "1", "'s", "\x1c", "\xa0", "ing", "<|endoftext|>", "A", "!", "\x00"]


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def ranks(ranks_path):
    with open(ranks_path, "rb") as file:
        return read_ranks(file.read())


def odd_texts(count):
    choose = random.Random(5)
    made = ["".join(choose.choices(BITS, k=choose.randint(1, 50))) for _ in range(count)]
    return [None, "", "a" * 30_000, " " * 5_000, "=-" * 9_999, "ab " * 50_000, *made, made[0]]


def test_neighbours_fit_when_merging_keeps_them(ranks):
    pairs, choose = BytePairs(ranks), random.Random(3)
    tokens = sorted(pairs.ids, key=lambda t: (len(t), t))[:9_000]
    for _ in range(20_000):
        left, right = choose.choices(tokens, k=2)
        assert pairs.fits(left, right) == (pairs.merged(left + right) == [left, right]), (left, right)


def test_short_pieces_side_by_side_equal_single_ones(ranks):
    pairs, choose = BytePairs(ranks), random.Random(4)
    pieces = ["".join(choose.choices("aehinorst é日=", k=choose.randint(1, 9))).encode() for _ in range(5_000)]
    assert [np.frombuffer(ids, np.uint32).tolist() for ids in pairs.encode_short(pieces)] == [pairs.encode(p) for p in pieces]


def test_repeated_parts_are_spelled_once():
    texts = ["a b a b", None, "", " b  c\xa0 d ", "a b", "é è \u3000 x"]
    found, begins = distinct_parts(pa.array(texts))
    spelled = found.to_pylist()
    assert ["".join(spelled[a:b]) for a, b in zip(begins, begins[1:])] == [text or "" for text in texts]
    assert spelled[:4] == ["a", " b", " a", " b"] and len(set(spelled)) == len(found.dictionary)
    assert " b  c\xa0 d " in spelled  # no cut at the edges, at double spaces or beside white space beyond ASCII


def test_byte_tokens_equal_the_original_library(spark, ranks, ranks_path, sample_folder):
    original = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = odd_texts(2_000) + [r.text for r in spark.read.parquet(f"{sample_folder}/documents.parquet").collect()]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    encoded = encode_bytes(docs, ranks_path)
    found = {r.doc_id: r for r in encoded.join(decode_bytes(encoded, ranks_path), "doc_id").collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        ids = original.encode_ordinary(text or "")
        row = found[k]
        assert row.token_ids == ids and row.n_tokens == len(ids)
        assert bytes(row.packed_ids) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert bytes(row.decoded) == (text or "").encode()


def test_empty_table_and_null_ids(spark, ranks_path):
    docs = spark.createDataFrame([(None, "a b"), (None, None)], "doc_id long, text string")
    assert sorted(len(r.token_ids) for r in encode_bytes(docs, ranks_path).collect()) == [0, 2]
    assert decode_bytes(encode_bytes(docs.where("false"), ranks_path), ranks_path).collect() == []


def test_common_ends_equal_the_intersection():
    random_numbers = np.random.default_rng(1)
    for _ in range(2_000):
        size = random_numbers.integers(1, 80)
        a = random_numbers.random(size) < random_numbers.random()
        b = np.where(random_numbers.random(size) < random_numbers.random(), a, ~a)
        a, b = (np.append(np.flatnonzero(ends), size) for ends in (a, b))
        in_a, in_b = common_ends(a, b)
        assert a[in_a].tolist() == b[in_b].tolist() == sorted(set(a) & set(b))
    assert [len(found) for found in common_ends(np.empty(0, int), np.empty(0, int))] == [0, 0]


def plain_links(texts, folder):
    """The link statistics by whole-text encoding and plain loops."""
    path = os.path.join(folder, "byte_bpe_50k.json")
    a, b = Tokenizer.from_file(path), sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    a.encode_special_tokens = True
    groups, counts = [], Counter()
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        a_bytes = {rank: token for token, rank in read_ranks(file.read()).items()}
    for text in texts:
        a_ids, b_ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        spelled = [b.id_to_piece(i) for i in b_ids]
        b_tokens = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b_ids, spelled)]
        if not text or b"".join(b_tokens) != b" " + text.encode():
            groups.append([])
            continue
        ends = [np.cumsum([len(token) for token in tokens]).tolist() for tokens in ([a_bytes[i] for i in a_ids], b_tokens)]
        own, i, j = [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            k, m = ends[0].index(end) + 1, ends[1].index(end) + 1
            own.append((a_ids[i:k], b_ids[j:m]))
            i, j = k, m
        groups.append(own)
        counts.update({(x, y) for left, right in own for x in left for y in right})
    highest = Counter()
    for (x, _), count in counts.items():
        highest[x] = max(highest[x], count)
    for own in groups:
        links = [(x, y) for left, right in own for x in left for y in right]
        written = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in own)
        yield (
            sum(len(left) for left, _ in own), sum(len(right) for _, right in own), len(own), len(links),
            sum(counts[link] == highest[link[0]] for link in links), sum(counts[link] for link in links),
            hashlib.sha256(written.encode()).hexdigest() if own else "",
        )


@pytest.mark.parametrize("known_pairs", [1_000_000, 100, 0])
def test_links_equal_plain_loops(spark, sample_folder, known_pairs):
    folder = os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    texts = [t and t[:3_000] for t in odd_texts(150)] + ["a▁b", "</s> <0x41><unk>", "aren't"]
    texts += [r.text for r in spark.read.parquet(f"{sample_folder}/documents.parquet").limit(60).collect()]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, row int").repartition(5)
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    found = {r.doc_id: tuple(r[name] for name in names) for r in link_statistics(docs, *paths, known_pairs=known_pairs).collect()}
    for k, wanted in enumerate(plain_links(texts, folder)):
        assert found[k] == wanted, repr(texts[k])[:80]
    assert link_statistics(docs.where("false"), *paths).collect() == []


def test_aligned_tokens_hold_the_groups(spark):
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs = spark.createDataFrame([(1, "hello unbelievable world"), (2, None), (None, "hello")], "doc_id long, text string").coalesce(1)
    rows = {r.doc_id: r for r in aligned_tokens(docs, *paths).collect()}
    assert rows[2].a_ids == rows[2].b_stops == []
    assert (rows[None].a_stops[-1], rows[None].b_stops[-1]) == (len(rows[None].a_ids), len(rows[None].b_ids))
    assert rows[1].a_ids[0] == rows[None].a_ids[0] and len(rows[1].a_stops) == len(rows[1].b_stops) > 2
    with open(paths[0]) as file:
        assert rows[None].a_ids == [json.load(file)["model"]["vocab"]["Ġhello"]]
