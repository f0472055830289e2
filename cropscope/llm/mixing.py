"""Mix sources to target weights by Sainte-Lague apportionment of equal blocks of words.

1. Targets: sources share the mix by weight, none above a multiple of its own size; what
   a capped source leaves over goes to the others by weight.
2. The mix is cut into blocks of equally many words, which go to the sources one by one
   by the highest quotient of target and odd divisor.  A source's blocks go to its shards
   in the same way, so every shard knows how many blocks to give.
3. A shard lines its documents up in a seeded order and gives whole rounds of all its
   words, then a run of blocks from a seeded start.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropscope.llm.words import word_count
from cropscope.session import reliable_checkpoint

#: Words in a block.
BLOCK_WORDS = 16
#: Words in a shard, about; a source of any size is split into as many shards as it needs.
SHARD_WORDS = 2_000_000


def capped_shares(weights: np.ndarray, sizes: np.ndarray, total: float, most: float) -> np.ndarray:
    """``total`` shared by weight with nobody above ``most`` times its size, the excess shared again."""
    targets, open_ = np.zeros(len(sizes)), sizes > 0
    left = min(total, most * sizes.sum())
    while open_.any() and left > 0:
        share = np.where(open_, weights * left / weights[open_].sum(), 0)
        over = open_ & (share >= most * sizes)
        if not over.any():
            return targets + share
        targets[over] = most * sizes[over]
        left -= targets[over].sum()
        open_ &= ~over
    return targets


def apportion(seats: int, votes: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Sainte-Lague: ``seats`` by the highest quotients votes / (2 * won + 1), nobody above ``most``.

    Starts from the rounded proportional share, which is at most a few seats per party off,
    and moves single seats by quotient from there.
    """
    won = np.minimum(np.floor(votes * (seats / max(votes.sum(), 1e-300)) + 0.5).astype(np.int64), most)
    seats = min(seats, int(most[votes > 0].sum()))
    while won.sum() > seats:
        won[np.argmin(np.where(won > 0, votes / np.maximum(2 * won - 1, 1), np.inf))] -= 1
    while won.sum() < seats:
        won[np.argmax(np.where((won < most) & (votes > 0), votes / (2 * won + 1), -1.0))] += 1
    return won


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    carried: Sequence[str] = (),
) -> DataFrame:
    """How many words the mix takes from every document.

    ``weights`` go to the sources in code-point order, null last, and repeat; the mix holds
    ``share`` times all words; no source gives more than ``most`` times its words.  Returns
    per row of ``docs`` the id, source, size (words), source_size, target, taken (words,
    repeats counted) and copies (whole documents to take, for use of documents as they are;
    0 for empty ones), then the columns ``carried`` along.  Null and empty texts have size 0.  Reruns take the same words.

    The number of sources is taken to be small enough to list, as the weights are.
    """
    place = F.xxhash64(F.lit(seed), F.col("id"), F.xxhash64("text"))
    sized = reliable_checkpoint(
        docs.select(
            F.col(id_column).alias("id"), F.col(source_column).cast("string").alias("source"), F.col(text_column).alias("text"), *carried
        ).select("id", "source", word_count(F.col("text")).alias("size"), place.alias("place"), *carried)
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).toPandas()
    order = sorted(range(len(sources)), key=lambda k: (sources["source"][k] is None, (sources["source"][k] or "").encode()))
    sources = sources.iloc[order].reset_index(drop=True)
    sizes = sources["source_size"].to_numpy(np.float64)
    share_of = np.resize(np.array(weights, np.float64), len(sources))
    sources["target"] = capped_shares(share_of, sizes, share * sizes.sum(), most)
    room = np.floor(most * sizes / BLOCK_WORDS).astype(np.int64)
    sources["blocks"] = apportion(round(sources["target"].sum() / BLOCK_WORDS), sources["target"].to_numpy(), room)
    sources["shards"] = np.maximum(np.ceil(sizes / SHARD_WORDS), 1).astype(np.int64)
    listed = docs.sparkSession.createDataFrame(
        [tuple(row) for row in sources.astype(object).itertuples(index=False)],
        "source string, source_size long, target double, blocks long, shards long",
    )
    dealt = sized.join(F.broadcast(listed), sized["source"].eqNullSafe(listed["source"])).drop(listed["source"])
    dealt = dealt.withColumn("shard", F.pmod("place", "shards"))

    def quotas(shards: pd.DataFrame) -> pd.DataFrame:
        votes = shards["words"].to_numpy(np.float64)
        room = np.floor(most * votes / BLOCK_WORDS).astype(np.int64)
        return shards[["number", "shard", "words"]].assign(quota=apportion(int(shards["blocks"].iloc[0]), votes, room) * BLOCK_WORDS)

    number = F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull())
    dealt = dealt.withColumn("number", number)
    shards = (
        dealt.groupBy("number", "shard").agg(F.sum("size").alias("words"), F.first("blocks").alias("blocks"))
        .groupBy("number").applyInPandas(quotas, "number long, shard long, words long, quota long")
    )
    # By rows, so that equal documents stand one behind the other.
    line = Window.partitionBy("number", "shard").orderBy("place", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = dealt.withColumn("end", F.sum("size").over(line)).join(shards, ["number", "shard"])
    rounds, rest = F.expr("quota div greatest(words, 1)"), F.expr("quota % greatest(words, 1)")
    begin = F.pmod(F.xxhash64(F.lit(seed), "number", "shard"), F.greatest("words", F.lit(1)))
    placed = placed.select("*", rounds.alias("rounds"), begin.alias("from"), (begin + rest).alias("to"))
    # The shard's words form a ring: the run may go past its end and on from its beginning.
    overlap = sum(
        F.greatest(F.lit(0), F.least(F.col("end") + turn, "to") - F.greatest(F.col("end") - F.col("size") + turn, "from"))
        for turn in (F.lit(0), F.col("words"))
    )
    first = F.col("end") - F.col("size")
    begins = ((first >= F.col("from")) & (first < F.col("to"))) | (first + F.col("words") < F.col("to"))
    return placed.select(
        F.col("id").alias(id_column),
        F.col("source").alias(source_column),
        "size",
        "source_size",
        "target",
        (F.col("rounds") * F.col("size") + overlap).cast("long").alias("taken"),
        F.when(F.col("size") > 0, F.col("rounds") + begins.cast("long")).otherwise(0).cast("int").alias("copies"),
        *carried,
    )
