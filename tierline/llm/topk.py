"""Exact search for the k vectors with the largest inner product with each query.

Vectors lie in a bounded number of cells around sampled pivots.  Every query first gets a
floor, its kth score within the sample, and visits only cells whose radius allows a score
as high.  Within a cell, blocks of queries and of vectors are both indexed by cover trees,
and pairs of nodes are pruned when no vector under one can reach the worst kth score of the
queries under the other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.llm.tables import checkpointed, load, usual_length

#: Vectors sampled for pivots and floors, pivots, and vectors or queries in one block.
SAMPLE, PIVOTS, BLOCK = 2048, 16, 8192
LEAF, CHILDREN = 64, 8


class CoverTree:
    """Nested balls over the rows of ``points``, which are put in the tree's order.  The
    centres under a node are picked farthest first, so none covers another."""

    def __init__(self, points: np.ndarray, order: np.ndarray) -> None:
        self.points, self.order = points, order
        self.children: list[list[int]] = []
        self.nodes: list[tuple[int, int, np.ndarray, float, float]] = []  # rows, centre, its norm, radius
        self._add(0, len(order))

    def _add(self, start: int, stop: int) -> int:
        rows = self.order[start:stop]
        own = self.points[rows]
        away = np.linalg.norm(own - own[0], axis=1)
        node, radius = len(self.nodes), float(away.max())
        self.nodes.append((start, stop, own[0], float(np.linalg.norm(own[0])), radius))
        self.children.append([])
        if len(rows) > LEAF and radius:
            nearest = np.zeros(len(rows), np.int64)
            for child in range(1, CHILDREN):
                centre = int(away.argmax())
                if away[centre] <= radius / 4:
                    break
                step = np.linalg.norm(own - own[centre], axis=1)
                closer = step < away
                nearest[closer], away = child, np.minimum(away, step)
            self.order[start:stop] = rows[np.argsort(nearest, kind="stable")]
            for size in np.bincount(nearest):
                if size:
                    self.children[node].append(self._add(start, start + int(size)))
                    start += int(size)
        return node


def search(query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """query id, vector id and score of the best ``k`` vectors for each query that reach its
    floor; equal scores go to the smaller id and no query finds its own id."""
    q_tree, v_tree = CoverTree(queries, np.arange(len(queries))), CoverTree(vectors, np.arange(len(vectors)))
    best = np.full((len(queries), k), -np.inf)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    if np.abs(queries).max() * np.abs(vectors).max() * queries.shape[1] >= 2**53:
        raise ValueError("scores may exceed 2^53, beyond which doubles are not exact")

    def bound(q: int, v: int) -> float:
        (_, _, a, na, ra), (_, _, b, nb, rb) = q_tree.nodes[q], v_tree.nodes[v]
        return (float(a @ b) + ra * nb + rb * na + ra * rb) * (1 + 1e-9) + 1e-6 * (1 + na * nb)

    stack = [(bound(0, 0), 0, 0)]
    while stack:
        most, q, v = stack.pop()
        rows = q_tree.order[slice(*q_tree.nodes[q][:2])]
        if most < np.maximum(best[rows, -1], floors[rows]).min():
            continue
        below_q, below_v = q_tree.children[q], v_tree.children[v]
        if below_q or below_v:
            # Open the wider ball; the most promising pair is taken first.
            if below_q and (not below_v or q_tree.nodes[q][4] > v_tree.nodes[v][4]):
                pairs = [(bound(x, v), x, v) for x in below_q]
            else:
                pairs = [(bound(q, x), q, x) for x in below_v]
            stack += sorted(pairs)
            continue
        columns = v_tree.order[slice(*v_tree.nodes[v][:2])]
        for part in range(0, len(columns), BLOCK):
            own = columns[part : part + BLOCK]
            scores = queries[rows] @ vectors[own].T
            reach = (scores >= np.maximum(best[rows, -1], floors[rows])[:, None]) & (ids[own] != query_ids[rows][:, None])
            for i in np.flatnonzero(reach.any(1)):
                row, found = rows[i], np.flatnonzero(reach[i])
                value = np.concatenate([best[row], scores[i, found]])
                name = np.concatenate([best_ids[row], ids[own[found]]])
                top = np.lexsort((name, -value))[:k]
                best[row], best_ids[row] = value[top], name[top]
    at = np.nonzero(best > -np.inf)
    return query_ids[at[0]], best_ids[at], best[at].astype(np.int64)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _pivots(sample: np.ndarray) -> np.ndarray:
    """Sampled vectors picked farthest first."""
    chosen, away = [0], np.linalg.norm(sample - sample[0], axis=1)
    while len(chosen) < PIVOTS and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
    return sample[chosen]


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` best scores of each query: query_id, rank (from 1), vec_id and score.

    ``vectors`` has vec_id and ``vector``, an array of whole numbers; ``is_query`` tells
    which rows are queries too.  Every row with another vec_id is a candidate for a query,
    repeated rows too; a repeated query is searched once, with its smallest vector.  Equal
    scores go to the smaller vec_id.  Null or empty vectors, those with a null component and those
    that have not the most frequent length take no part.  Scores that could reach
    2^53 are an error.
    """
    schema = "query_id long, rank int, vec_id long, score long"
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"), is_query.alias("is_query"))
    vectors = vectors.where("size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)")
    size = usual_length(vectors)
    vectors = vectors.where(F.size("vector") == size)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vec_id", "vector").toArrow()
    if not sample.num_rows:
        return vectors.sparkSession.createDataFrame([], schema)
    known, known_ids = _matrix(sample["vector"].combine_chunks()), sample["vec_id"].to_numpy()
    pivots = _pivots(known)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = np.stack([np.linalg.norm(_matrix(batch.column(1)) - p, axis=1) for p in pivots], 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(away.argmin(1).astype(np.int32)), pa.array(away.min(1))], names=["vec_id", "vector", "is_query", "cell", "away"]
            )

    placed = checkpointed(vectors.mapInArrow(assign, "vec_id long, vector array<long>, is_query boolean, cell int, away double"))
    cells = placed.groupBy("cell").agg(F.max("away").alias("radius"), F.count("*").alias("n"), F.count_if("is_query").alias("queries")).collect()  # one row a pivot
    radius = np.full(len(pivots), -np.inf)
    blocks = np.zeros(len(pivots), np.int32)
    for c in cells:
        radius[c.cell], blocks[c.cell] = c.radius, math.ceil(c.n / BLOCK)
    query_parts = max(1, math.ceil(sum(c.queries for c in cells) / BLOCK))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query once for each cell that may hold one of its best."""
        for batch in batches:
            q, ids = _matrix(batch.column(1)), batch.column(0).to_numpy()
            scores = np.where(known_ids == ids[:, None], -np.inf, q @ known.T)
            floor = np.partition(scores, -k, axis=1)[:, -k] if len(known) >= k else np.full(len(q), -np.inf)
            norm = np.linalg.norm(q, axis=1)[:, None]
            most = (q @ pivots.T + norm * radius) * 1.0
            slack = 1e-6 * (1 + norm * np.linalg.norm(pivots, axis=1)) + 1e-9 * np.abs(np.where(np.isfinite(most), most, 0))
            row, cell = np.nonzero((most + slack >= floor[:, None]) & (blocks > 0))
            # A floor met by rounding alone must not shut out an equal score.
            yield pa.RecordBatch.from_arrays(
                [*(c.take(pa.array(row)) for c in batch.columns), pa.array((floor - 1e-9 * np.abs(np.where(np.isfinite(floor), floor, 0)))[row]), pa.array(cell.astype(np.int32)), pa.array(blocks[cell])],
                names=["vec_id", "vector", "floor", "cell", "blocks"],
            )

    n_blocks = F.element_at(F.array(*(F.lit(int(b)) for b in blocks)), F.col("cell") + 1)
    spread = lambda seed, parts: F.pmod(F.xxhash64("vec_id", F.lit(seed)), parts).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), parts - 1))
    routed = placed.where("is_query").groupBy("vec_id").agg(F.min("vector").alias("vector")).mapInArrow(route, "vec_id long, vector array<long>, floor double, cell int, blocks int")
    routed = routed.select("vec_id", "vector", "floor", "cell", spread(2, F.lit(query_parts)).alias("part"), every(F.col("blocks")).alias("block"))
    stored = placed.select("vec_id", "vector", "cell", spread(1, n_blocks).alias("block"), every(F.lit(query_parts)).alias("part"))

    def pairs(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        got = search(
            queries["vec_id"].to_numpy(), np.stack(queries["vector"]).astype(np.float64), queries["floor"].to_numpy(),
            rows["vec_id"].to_numpy(), np.stack(rows["vector"]).astype(np.float64), k,
        )
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), got)))

    keys = ["cell", "block", "part"]
    found = routed.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInPandas(pairs, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_numbers(embedding: Column) -> Column:
    """floor(256 x) of each component; null if any is null or not finite."""
    odd = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(embedding, lambda x: F.floor(x.cast("double") * 256)))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the largest inner product."""
    rows = load(spark, folder, "embeddings").select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return top_k(rows, F.col("vec_id") % 50 == 0, 5)
