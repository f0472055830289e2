"""A small hand-made unigram model against the original library, and how archive reading is spread."""

import struct

import pytest

from cropscope.llm import warc
from cropscope.llm.pieces import parity


def _field(number, value):
    """One protobuf field: a whole number, a float or bytes."""
    if isinstance(value, float):
        return bytes([number << 3 | 5]) + struct.pack("<f", value)
    encoded = lambda n: bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encoded(n >> 7)
    if isinstance(value, int):
        return encoded(number << 3) + encoded(value)
    return encoded(number << 3 | 2) + encoded(len(value)) + value


def write_model(path, fallback):
    """Made-up pieces and scores: single characters, some longer pieces, and the special ones."""
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3)]
    pieces += [(f"<0x{k:02X}>", 0.0, 6) for k in range(256)] if fallback else []
    pieces += [(c, -5.0 - k / 8, 1) for k, c in enumerate("▁abcdehiklnstu<>/0x4")]
    pieces += [(text, -4.0 - k / 4, 1) for k, text in enumerate(["▁the", "th", "he", "▁a", "an", "▁hi", "st", "ab", "unk", "▁<"])]
    data = b"".join(_field(1, _field(1, text.encode()) + _field(2, score) + _field(3, kind)) for text, score, kind in pieces)
    data += _field(2, _field(3, 1) + _field(35, int(fallback)))
    data += _field(3, _field(1, b"identity") + _field(3, 1) + _field(4, 1) + _field(5, 1))
    path.write_bytes(data)
    return str(path)


@pytest.mark.parametrize("fallback", [True, False])
def test_unigram_model_matches_the_original(tmp_path, fallback):
    texts = ["", "the stable hint", "<s> hi", "</s>", "<0x41> b", "a<0x41>", "<unk>", "  an   ant ", "hé the 日本", "<0x4", "ab<0x00><s>the"]
    assert parity(write_model(tmp_path / "unigram.model", fallback), texts) == []


def test_reading_tasks_grow_with_the_archives(spark, scratch, monkeypatch):
    pages = spark.createDataFrame([(k, f"u{k}", f"{k} page") for k in range(200)], "page_id long, url string, html string")
    packages = warc.write_packages(pages, scratch)
    size = sum(row.bytes for row in packages.collect())
    assert warc.read_packages(packages).rdd.getNumPartitions() == 1
    monkeypatch.setattr(warc, "TASK_BYTES", size // 5)
    monkeypatch.setattr(warc, "RANGE_BYTES", size // 50)
    records = warc.read_packages(packages)
    assert records.rdd.getNumPartitions() >= 5 and records.count() == 200
