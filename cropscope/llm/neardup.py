"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification, grouping.

Two documents are linked if the sets of their five-word shingles overlap by 75 % or
more of their union; linked documents form groups, directly or through others.

1. One pass over the texts gives each document's shingle count, a digest of its whole
   shingle set and a SuperMinHash signature cut into bands.
2. Documents with equal sets are one text from here on, so a group of copies of any
   size costs one row.
3. Texts that agree in a band meet in a bucket.  A bucket ties its members to its
   smallest id only; the families that arise hold every pair worth comparing.
4. Families are compared on full shingle sets, in blocks of bounded size.
5. The links found are joined into groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropscope.llm.components import components
from cropscope.llm.words import distinct_sorted, mix, multipliers, text_slices, texts_of, word_hashes, word_windows
from cropscope.session import reliable_checkpoint

SHINGLE_WORDS = 5
#: Least overlap of two linked documents, in hundredths of the union.
LEAST_OVERLAP = 75
#: With 32 bands of 4 values, two texts at the least overlap share no band 5 times in a million.
BANDS, BAND_VALUES = 32, 4
VALUES = BANDS * BAND_VALUES
#: Texts and shingles compared at once; a larger family is compared block against block.
BLOCK_TEXTS, BLOCK_SHINGLES = 2048, 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOW_HALF = np.uint64(0xFFFFFFFF)
_SET_BITS = np.uint64(48)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 48-bit shingle hashes of each text of one slice, sorted, with offsets per text.

    A text of fewer than five words is one shingle of all its words; a text without
    words has none.
    """
    hashes, offsets = word_hashes(texts)
    shingles, at = word_windows(hashes, offsets, SHINGLE_WORDS)
    owner = texts_of(at, offsets)
    lengths = np.diff(offsets)
    for width in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(lengths == width)
        if len(short):
            total = np.zeros(len(short), np.uint64)
            for k, factor in enumerate(multipliers(width, seed=width)):
                total += hashes[offsets[short] + k] * factor
            shingles, owner = np.concatenate([shingles, mix(total)]), np.concatenate([owner, short])
    keys = distinct_sorted((owner.astype(np.uint64) << _SET_BITS) | (shingles >> np.uint64(16)))
    sets = keys & np.uint64((1 << 48) - 1)
    return sets, np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << _SET_BITS)


def signatures(sets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """SuperMinHash signatures, one row of ``VALUES`` 32-bit integers per non-empty set.

    Every element ranks all positions of the signature by a random permutation of its
    own and offers rank plus a random fraction to each; a position keeps the least
    offer.  Ranks are dealt out in step for all sets, and a set drops out once no later
    rank could lower any of its values, which for long texts is after two or three.
    """
    sizes = np.diff(offsets)
    full = np.flatnonzero(sizes)
    values = np.full((len(full), VALUES), np.uint32(0xFFFFFFFF))
    flat = values.reshape(-1)
    owner = np.repeat(np.arange(len(full)), sizes[full])
    state, places, rows = sets, None, None
    for rank in range(VALUES):
        if rank:
            open_sets = values.max(axis=1) >= rank << 24
            still = open_sets[owner]
            if not still.any():
                break
            if rank == 1:
                owner, state, first = owner[still], state[still], place[still]
                rows = np.arange(len(owner))
                places = np.tile(np.arange(VALUES, dtype=np.uint8), (len(owner), 1))
                places[rows, first] = 0
                places[:, 0] = first
            elif still.mean() < 0.7:
                owner, state, places = owner[still], state[still], places[still]
                rows = np.arange(len(owner))
        state = mix(state + _STEP)
        pick = rank + (((state & _LOW_HALF) * np.uint64(VALUES - rank)) >> np.uint64(32)).astype(np.int64)
        if rank:
            place = places[rows, pick]
            places[rows, pick] = places[:, rank]
        else:
            place = pick
        offer = ((state >> np.uint64(40)) | np.uint64(rank << 24)).astype(np.uint32)
        np.minimum.at(flat, owner * VALUES + place, offer)
    return values


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, n_shingles, set_digest, bands) of each document; no digest or bands for an empty set."""
    factors = multipliers(VALUES, seed=7).reshape(BANDS, BAND_VALUES)
    for batch in batches:
        for part in text_slices(batch, "text"):
            sets, offsets = shingle_sets(part.column("text"))
            sizes = np.diff(offsets)
            full = np.flatnonzero(sizes)
            bands = mix((signatures(sets, offsets).reshape(-1, BANDS, BAND_VALUES) * factors).sum(axis=2))
            digest = np.zeros((len(full), 2), np.uint64)
            if len(full):
                for k in range(2):
                    digest[:, k] = np.add.reduceat(mix(sets + factors[k, k]), offsets[full])
            missing = sizes == 0
            at = np.cumsum(~missing) - 1
            take = pa.array(np.maximum(at, 0), mask=missing)
            yield pa.record_batch(
                {
                    "id": part.column("id"),
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "set_digest": pa.FixedSizeBinaryArray.from_buffers(
                        pa.binary(16), len(full), [None, pa.py_buffer(digest.tobytes())]
                    ).cast(pa.binary()).take(take),
                    "bands": pa.ListArray.from_arrays(
                        pa.array(np.arange(len(full) + 1) * BANDS, pa.int32()), pa.array(bands.reshape(-1).view(np.int64))
                    ).take(take),
                }
            )


def linked_in_block(ids: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Links between the texts of one block, enough to connect all that are linked.

    Counts the shingles that each text shares with every other one through lists of
    the texts that hold each shingle, so the overlaps are exact.
    """
    table = pa.record_batch({"text": texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts})
    parts = [shingle_sets(part.column("text")) for part in text_slices(table, "text")]
    sizes = np.concatenate([np.diff(offsets) for _, offsets in parts])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    shingles = np.concatenate([s for s, _ in parts])
    order = np.argsort(shingles, kind="stable")
    ranked = shingles[order]
    begins = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    holders = np.diff(np.append(begins, len(ranked)))
    codes = np.empty(len(ranked), np.int64)
    codes[order] = np.repeat(np.arange(len(begins)), holders)
    lists = owner[order]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    group = np.arange(len(sizes))
    left, right = [], []
    for text in range(len(sizes)):
        mine = codes[bounds[text] : bounds[text + 1]]
        mine = mine[holders[mine] > 1]
        if not len(mine):
            continue
        counts = holders[mine]
        steps = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        shared = np.bincount(lists[np.repeat(begins[mine], counts) + steps], minlength=len(sizes))
        linked = 100 * shared >= LEAST_OVERLAP * (sizes[text] + sizes - shared)
        linked &= (group != group[text]) & (shared > 0)
        for other in np.unique(group[linked]):
            left.append(ids[text])
            right.append(ids[other])
            group[group == other] = group[text]
    return np.array(left, np.int64), np.array(right, np.int64)


def _compare(table: pa.Table) -> pa.Table:
    a, b = linked_in_block(np.asarray(table.column("id")), table.column("text"))
    return pa.table({"a": a, "b": b})


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's group of near-duplicates.

    Returns one row per row of ``docs``: the id column, n_shingles, component_id (the
    smallest id of the group, the document's own if it is alone) and kept (whether the
    document is that smallest one).  Ids are whole numbers and should be unique.  Null
    and empty texts have no shingles and are linked with nothing.  A row with a null id
    is in no group: its component_id is null and it is kept.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    profile = reliable_checkpoint(
        texts.mapInArrow(_profile, "id long, n_shingles long, set_digest binary, bands array<long>")
    )
    named = profile.where(F.col("id").isNotNull() & F.col("set_digest").isNotNull())
    # Stored first, so that Spark can split the join where a text has very many copies.
    first = named.groupBy("set_digest").agg(F.min("id").alias("twin"), F.max("id").alias("last"))
    first = reliable_checkpoint(first.where(F.col("twin") != F.col("last")).drop("last"))
    twins = named.select("id", "set_digest").join(first, "set_digest").where(F.col("id") != F.col("twin"))
    twins = reliable_checkpoint(twins.select("id", "twin").distinct())

    bands = (
        named.select("id", "bands")
        .join(twins.select("id"), "id", "left_anti")
        .select("id", F.explode("bands").alias("band"))
    )
    shared = bands.groupBy("band").agg(F.min("id").alias("least"), F.max("id").alias("most"))
    shared = shared.where(F.col("least") != F.col("most")).select("band", "least")
    ties = bands.join(shared, "band").select(F.col("id").alias("a"), F.col("least").alias("b")).distinct()
    families = components(ties)
    families = families.union(families.select("component", "component").distinct()).toDF("id", "family")

    sized = families.join(named.select("id", "n_shingles"), "id")
    blocks = sized.groupBy("family").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    members = families.join(blocks, "family").withColumn("own", own)
    others = F.filter(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda block: (F.col("blocks") == 1) | (block != F.col("own"))
    )
    links = (
        texts.join(members, "id")
        .select("id", "text", "family", "own", F.explode(others).alias("other"))
        .groupBy("family", F.least("own", "other"), F.greatest("own", "other"))
        .applyInArrow(lambda table: _compare(table.select(["id", "text"])), "a long, b long")
    )
    groups = components(links)

    named_twin = profile.select("id", "n_shingles").join(twins, "id", "left")
    grouped = named_twin.withColumn("text_id", F.coalesce("twin", "id")).join(
        groups.withColumnRenamed("node", "text_id"), "text_id", "left"
    )
    component = F.coalesce("component", "text_id")
    return grouped.select(
        F.col("id").alias(id_column),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
