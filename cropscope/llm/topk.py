"""Exact top-k search by inner product with cover trees over queries and data.

Queries and data are dealt to blocks of bounded size, and every block of queries meets
every block of data in a task of its own.  There both sides are indexed by cover trees:
a node is a centre with a radius that covers its points, and its children have half that
radius or less.  By Cauchy and Schwarz no pair from two nodes can score above

    q.p + |q| R + |p| r + r R      (centres q and p, covering radii r and R),

so a pair of nodes is skipped once that is below the worst kth score in the query node.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Points in a block of data and in a block of queries.
DATA_BLOCK, QUERY_BLOCK = 8192, 4096
#: Nodes of so few points are not divided further.
LEAF_POINTS = 64
#: Data leaves scored at once.
LEAVES_AT_ONCE = 8
#: Relative room for rounding in the bound.
SLACK = 1e-9


@dataclass
class CoverTree:
    """Nodes as parallel lists; ``points`` holds the indexes of each node's points."""

    vectors: np.ndarray
    centres: list[np.ndarray] = field(default_factory=list)
    radii: list[float] = field(default_factory=list)
    points: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.squares = np.einsum("ij,ij->i", self.vectors, self.vectors)
        everything = np.arange(len(self.vectors))
        self._add(0, everything, self._distances(0, everything))
        waiting = [0]
        while waiting:
            node = waiting.pop()
            if len(self.points[node]) > LEAF_POINTS and self.radii[node] > 0:
                self._divide(node)
                waiting += self.children[node]
        self.centre_table, self.radius_table = np.stack(self.centres), np.array(self.radii)
        self.norms = np.linalg.norm(self.centre_table, axis=1)

    def _distances(self, point: int, others: np.ndarray) -> np.ndarray:
        squared = self.squares[others] + self.squares[point] - 2 * (self.vectors[others] @ self.vectors[point])
        return np.sqrt(np.maximum(squared, 0))

    def _add(self, centre: int, points: np.ndarray, distances: np.ndarray) -> int:
        self.centres.append(self.vectors[centre])
        self.radii.append(float(distances.max()))
        self.points.append(points)
        self.children.append([])
        return len(self.centres) - 1

    def _divide(self, node: int) -> None:
        """Cover the node's points by balls of half its radius, each around the farthest point yet.

        What is left when only a leaf's worth of points is uncovered becomes one leaf, so
        scattered points do not end up in nodes of their own.
        """
        left, reach = self.points[node], self.radii[node] / 2
        apart = np.full(len(left), np.inf)
        while len(left):
            centre = left[int(np.argmax(apart))]
            distances = self._distances(centre, left)
            near = distances <= max(reach, 0.0)
            near[left == centre] = True
            if len(left) <= LEAF_POINTS:
                near[:] = True
            elif near.sum() < LEAF_POINTS:
                near[:] = False
                near[np.argpartition(distances, LEAF_POINTS - 1)[:LEAF_POINTS]] = True
            self.children[node].append(self._add(centre, left[near], distances[near]))
            apart = np.minimum(apart, distances)[~near]
            left = left[~near]

    def below(self, nodes: np.ndarray) -> np.ndarray:
        """The nodes one level further down; leaves stay."""
        return np.array([c for n in nodes for c in (self.children[n] or [n])], np.int64)


def search(
    query_ids: np.ndarray, queries: np.ndarray, data_ids: np.ndarray, data: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of each query's best ``k`` data points other than itself, ties to smaller ids.

    Places beyond the number of data points have the score -inf.
    """
    asked, known = CoverTree(queries), CoverTree(data)
    scores = np.full((len(queries), k), -np.inf)
    ids = np.full((len(queries), k), np.iinfo(np.int64).max)

    def bounds(node: int, others: np.ndarray) -> np.ndarray:
        r, q, lengths = asked.radii[node], asked.norms[node], known.norms[others]
        reach = known.radius_table[others]
        top = known.centre_table[others] @ asked.centres[node] + q * reach + r * lengths + r * reach
        return top + SLACK * (q + r) * (lengths + reach)

    def score(rows: np.ndarray, points: np.ndarray) -> None:
        found = queries[rows] @ data[points].T
        found[query_ids[rows][:, None] == data_ids[points]] = -np.inf
        all_scores = np.hstack([scores[rows], found])
        all_ids = np.hstack([ids[rows], np.broadcast_to(data_ids[points], found.shape)])
        best = np.lexsort((all_ids, -all_scores), axis=-1)[:, :k]
        scores[rows], ids[rows] = np.take_along_axis(all_scores, best, 1), np.take_along_axis(all_ids, best, 1)

    waiting = [(0, np.zeros(1, np.int64))]
    while waiting:
        node, others = waiting.pop()
        rows = asked.points[node]
        others = others[bounds(node, others) >= scores[rows, -1].min()]
        if asked.children[node]:
            waiting += [(child, known.below(others)) for child in asked.children[node]]
            continue
        while any(known.children[n] for n in others):
            others = known.below(others)
            others = others[bounds(node, others) >= scores[rows, -1].min()]
        top = bounds(node, others)
        order = np.argsort(-top)
        for at in range(0, len(order), LEAVES_AT_ONCE):
            some = order[at : at + LEAVES_AT_ONCE]
            some = some[top[some] >= scores[rows, -1].min()]
            if not len(some):
                break
            score(rows, np.concatenate([known.points[n] for n in others[some]]))
    return ids, scores


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows of one matrix; shorter ones end in zeros."""
    lists = vectors.combine_chunks()
    lengths = np.asarray(lists.value_lengths())
    matrix = np.zeros((len(lengths), max(int(lengths.max(initial=0)), 1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.asarray(lists.flatten())
    return matrix


def top_k(vectors: DataFrame, is_query: str, k: int, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Each query's ``k`` best other rows by inner product: (query_id, rank, id, score double).

    ``is_query`` is a SQL condition on the columns of ``vectors``.  Every row is a
    candidate for every query but those with its own id.  Ties go to the smaller id.
    Vectors that are null or hold a null, infinite or NaN component, and rows with a null
    id, take no part.  Vectors of different lengths are compared as if the shorter ended
    in zeros.  With no candidates a query has no rows.
    """
    value = F.col(vector_column).cast("array<double>")
    usable = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    items = vectors.where(F.col(id_column).isNotNull() & value.isNotNull() & usable).select(
        F.col(id_column).cast("long").alias("id"), value.alias("vector"), F.expr(is_query).alias("asks")
    )
    count, asking = items.agg(F.count("*"), F.count_if("asks")).first()
    data_blocks, query_blocks = -(-count // DATA_BLOCK) or 1, -(-asking // QUERY_BLOCK) or 1

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        block = F.pmod(F.xxhash64("id"), F.lit(blocks)).alias(own)
        return rows.select("id", "vector", block, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    data = dealt(items, "data_block", data_blocks, "query_block", query_blocks).withColumn("asks", F.lit(False))
    queries = dealt(items.where("asks"), "query_block", query_blocks, "data_block", data_blocks).withColumn("asks", F.lit(True))

    def meet(table: pa.Table) -> pa.Table:
        ids, matrix = np.asarray(table["id"]), _matrix(table["vector"])
        asks = np.asarray(table["asks"])
        if asks.any() and not asks.all():
            found, scores = search(ids[asks], matrix[asks], ids[~asks], matrix[~asks], k)
            real = np.isfinite(scores)
            owner = np.repeat(ids[asks], k).reshape(scores.shape)
            return pa.table({"query_id": owner[real], "id": found[real], "score": scores[real]})
        return pa.table({"query_id": ids[:0], "id": ids[:0], "score": np.empty(0)})

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        data.unionByName(queries)
        .groupBy("data_block", "query_block")
        .applyInArrow(meet, "query_id long, id long, score double")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "id", "score")
    )
