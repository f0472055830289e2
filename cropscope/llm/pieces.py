"""SentencePiece encoding and decoding on the tokenizers library.

The model file is read directly (it is a protobuf message), and its normaliser, word
marker, pieces and scores and byte fallback are rebuilt as a fast multithreaded tokenizer.
``parity`` holds the result against the original library on given texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropscope.llm.words import text_slices

#: The visible character that stands for a space in pieces.
MARKER = "▁"
#: Piece kinds and model kinds as numbered in the file format.
UNKNOWN, CONTROL, BYTE = 2, 3, 6
UNIGRAM, BPE = 1, 2


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(field number, value) of a protobuf message; fixed and nested values stay bytes."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = number()
        kind = key & 7
        if kind == 0:
            yield key >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(kind) or number()
            yield key >> 3, data[at : at + size]
            at += size


def read_model(data: bytes) -> dict:
    """Pieces as (text, score, kind), the model kind and the normaliser's settings."""
    import struct

    pieces, trainer, normaliser = [], {}, {}
    for number, value in _fields(data):
        if number == 1:
            piece = dict(_fields(value))
            score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
            pieces.append((piece.get(1, b"").decode(), score, piece.get(3, 1)))
        elif number == 2:
            trainer = dict(_fields(value))
        elif number == 3:
            normaliser = dict(_fields(value))
    return {
        "pieces": pieces,
        "kind": trainer.get(3, UNIGRAM),
        "charsmap": normaliser.get(2, b""),
        "add_prefix": bool(normaliser.get(3, 1)),
        "squeeze_spaces": bool(normaliser.get(4, 1)),
    }


def build_tokenizer(data: bytes):
    """A tokenizer of the tokenizers library that encodes and decodes like the model file.

    One case differs: a unigram model with an ordinary piece that contains ``<0`` does not use
    it where the text spells the name of a byte piece, such as ``<0x41>``.
    """
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

    model = read_model(data)
    pieces = model["pieces"]
    ids = {text: k for k, (text, _, _) in enumerate(pieces)}
    unknown = next((k for k, (_, _, kind) in enumerate(pieces) if kind == UNKNOWN), None)
    fallback = any(kind == BYTE for _, _, kind in pieces)
    if model["kind"] == BPE:
        plain = {text: -score for text, score, kind in pieces if kind not in (UNKNOWN, CONTROL, BYTE)}
        merges = [
            (cost, text[:cut], text[cut:])
            for text, cost in plain.items()
            for cut in range(1, len(text))
            if text[:cut] in plain and text[cut:] in plain
        ]
        merges.sort(key=lambda merge: merge[0])
        core = models.BPE(
            ids, [merge[1:] for merge in merges], unk_token=pieces[unknown][0], fuse_unk=True, byte_fallback=fallback
        )
    else:
        # Text never spells control and unknown pieces: normalised text has no plain space, so their new names match nothing.
        named = [(f" {k}" if kind in (UNKNOWN, CONTROL) else text, score) for k, (text, score, kind) in enumerate(pieces)]
        core = models.Unigram(named, unk_id=unknown, byte_fallback=fallback)
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model["charsmap"])] if model["charsmap"] else []
    if model["squeeze_spaces"]:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if model["add_prefix"]:
        steps.append(normalizers.Prepend(MARKER))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARKER)])
    cuts = []
    if not any(MARKER in text.lstrip(MARKER) for text in ids):
        # No piece runs on into the next word, so words are encoded, and remembered, one by one.
        cuts.append(pre_tokenizers.Split(Regex(f"{MARKER}+[^{MARKER}]*|[^{MARKER}]+"), "isolated"))
    if model["kind"] != BPE and fallback:
        # Text that spells the name of a byte piece is not that piece.
        cuts.append(pre_tokenizers.Split(Regex("<(?=0x[0-9A-F]{2}>)"), "merged_with_previous"))
    if cuts:
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(cuts)
    strip = [decoders.Strip(" ", 1, 0)] if model["add_prefix"] else []
    tokenizer.decoder = decoders.Sequence(
        [decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse(), *strip]
    )
    return tokenizer


def parity(model_path: str, texts: list[str]) -> list[str]:
    """The texts that this tokenizer and the original library encode differently."""
    import sentencepiece

    original = sentencepiece.SentencePieceProcessor(model_file=model_path)
    with open(model_path, "rb") as file:
        tokenizer = build_tokenizer(file.read())
    ours = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    return [text for text, mine, theirs in zip(texts, ours, original.encode(texts)) if mine != theirs]


def piece_bytes(data: bytes) -> pa.Array:
    """What each piece of the model file stands for in a text, as bytes."""
    pieces = read_model(data)["pieces"]
    return pa.array(
        [bytes([int(text[3:5], 16)]) if kind == BYTE else text.replace(MARKER, " ").encode() for text, _, kind in pieces],
        pa.binary(),
    )


def decode_ids(token_ids: pa.ListArray, pieces: pa.Array, add_prefix: bool) -> pa.Array:
    """The UTF-8 bytes of texts given as piece ids, all texts of a slice at once.

    Equals the tokenizer's own decoder on every valid sequence, at a fraction of its time.
    """
    texts = pc.binary_join(pa.ListArray.from_arrays(token_ids.offsets, pieces.take(token_ids.values)), b"")
    if not add_prefix:
        return texts
    return pc.if_else(pc.starts_with(texts, b" "), pc.binary_replace_slice(texts, 0, 1, b""), texts)


def encode_pieces(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every text as piece ids, and whether decoding gives the text back.

    Returns per row: the id, n_chars, n_tokens, token_ids and round_trip.  Null texts count
    as empty, and empty texts have no tokens.  Models whose normaliser rewrites text cannot
    give it back exactly; round_trip then says so.  A task encodes with as many threads as
    ``spark.task.cpus`` grants it.
    """
    with open(model_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    threads = docs.sparkSession.sparkContext.getConf().get("spark.task.cpus", "1")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["RAYON_NUM_THREADS"], os.environ["TOKENIZERS_PARALLELISM"] = threads, "true"
        tokenizer, pieces = build_tokenizer(shared.value), piece_bytes(shared.value)
        add_prefix = read_model(shared.value)["add_prefix"]
        for batch in batches:
            for part in text_slices(batch, "text"):
                column = part.column("text").cast(pa.large_string()).fill_null("")
                texts = column.to_pylist()
                encoded = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
                ids = pa.array([e.ids if t else [] for t, e in zip(texts, encoded)], pa.list_(pa.int32()))
                yield pa.record_batch(
                    {
                        "id": part.column("id"),
                        "n_chars": pc.utf8_length(column).cast(pa.int64()),
                        "n_tokens": pc.list_value_length(ids).cast(pa.int64()),
                        "token_ids": ids,
                        "round_trip": pc.equal(decode_ids(ids, pieces, add_prefix), column.cast(pa.binary())),
                    }
                )

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    columns = f"id {kind}, n_chars long, n_tokens long, token_ids array<int>, round_trip boolean"
    return texts.mapInArrow(encode, columns).withColumnRenamed("id", id_column)
