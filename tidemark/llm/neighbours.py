"""Nearest neighbours by counting collisions on single projections.

Rows are indexed in blocks.  A block keeps one sorted array per random projection
and each row's rank in it.  A query opens a window around its own projection in
every array; rows that lie inside enough windows are candidates, and the windows
widen (the same arrays serve every radius) until there are enough of them.
Candidates are then compared exactly.  Queries come in blocks too and meet every
row block, so memory is bounded by two blocks and every row is searched.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 1 << 13
#: Rows travel and are indexed once for each block of queries, so these blocks are large.
QUERIES_PER_BLOCK = 1 << 16
#: Queries searched together in an index; bounds the memory beside it.
QUERIES_AT_ONCE = 1 << 10
PROJECTIONS = 64
#: Share of the windows a candidate lies in.
COLLISIONS = 0.7
#: Rows of a block that must qualify before widening stops: a share of them, and no fewer than this many,
#: since in many dimensions the nearest few of a small block hardly stand out in single projections.
ENOUGH = 0.1
ENOUGH_ROWS = 1000
FIRST_RADIUS = 1.0
WIDENING = 1.15
SEED = 7


def usable(vector: str) -> Column:
    """Whether a vector is set, finite in every component and not zero."""
    return F.expr(f"""{vector} is not null and size({vector}) > 0
        and forall({vector}, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))
        and exists({vector}, x -> x <> 0)""")


def directions(dimensions: int) -> np.ndarray:
    """``PROJECTIONS`` random directions, orthogonal as far as the dimensions allow."""
    rng, parts = np.random.default_rng(SEED), []
    while sum(p.shape[1] for p in parts) < PROJECTIONS:
        parts.append(np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0])
    return np.concatenate(parts, axis=1)[:, :PROJECTIONS]


class Block:
    """The collision index of a block of vectors for inner-product search.

    One more component gives all vectors the same length, so that the largest
    inner products are the smallest distances."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        norms = np.einsum("ij,ij->i", vectors, vectors)
        lifted = np.column_stack([vectors, np.sqrt(np.maximum(norms.max() - norms, 0))])
        self.length = np.sqrt(norms.max())
        self.directions = directions(lifted.shape[1])
        projected = lifted @ self.directions
        order = projected.argsort(axis=0, kind="stable")
        self.arrays = np.take_along_axis(projected, order, 0).T.copy()
        self.ranks = np.empty((PROJECTIONS, len(ids)), np.uint16)
        np.put_along_axis(self.ranks, order.T, np.arange(len(ids), dtype=np.uint16)[None, :].repeat(PROJECTIONS, 0), 1)
        self.unit = max(float(projected.std()), 1e-30)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query the ids and inner products of its k best candidates, itself excluded."""
        # A query's length doesn't change its order of inner products, so it gets the block's.
        scaled = queries * (self.length / np.linalg.norm(queries, axis=1, keepdims=True))
        places = scaled @ self.directions[:-1]
        need = int(np.ceil(COLLISIONS * PROJECTIONS))
        enough = min(len(self.ids), k + 1 + max(ENOUGH_ROWS, int(ENOUGH * len(self.ids))))
        found: list = [None] * len(queries)
        left, radius = np.arange(len(queries)), FIRST_RADIUS * self.unit
        shifted, inside = np.empty_like(self.ranks), np.empty(self.ranks.shape, bool)
        while len(left):
            low = np.stack([a.searchsorted(places[left, j] - radius, "left") for j, a in enumerate(self.arrays)], 1)
            high = np.stack([a.searchsorted(places[left, j] + radius, "right") for j, a in enumerate(self.arrays)], 1)
            wider = []
            for i, q in enumerate(left):
                # rank - low < high - low, without sign: the rank lies in the window.
                np.subtract(self.ranks, low[i].astype(np.uint16)[:, None], out=shifted)
                np.less(shifted, (high[i] - low[i]).astype(np.uint16)[:, None], out=inside)
                collisions = np.add.reduce(inside.view(np.uint8), axis=0, dtype=np.uint8)
                rows = np.flatnonzero(collisions >= need)
                if len(rows) < enough:
                    wider.append(q)
                    continue
                rows = rows[self.ids[rows] != query_ids[q]]
                # Unlike a matrix product, this adds up every row alike, so equal vectors tie exactly.
                scores = np.einsum("ij,j->i", self.vectors[rows], queries[q])
                best = np.lexsort((self.ids[rows], -scores))[:k]
                found[q] = self.ids[rows][best], scores[best]
            left, radius = np.array(wider, int), radius * WIDENING
        return found


def nearest(vectors: DataFrame, queries: Column, k: int, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for each row where ``queries`` holds.

    Returns ``query_id, rank, vec_id, score``, nearest first, ties to the smaller id;
    fewer than k rows only if there are fewer others.  Vectors that are NULL, empty,
    zero or hold NULL or non-finite components, and rows without an id, take no part.
    Vectors are compared with those of the same dimension; rows repeating an id count
    once.  The score is exact, in double precision.
    """
    rows = vectors.where(usable(vector_column) & F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
        F.size(vector_column).alias("dimensions"),
        F.coalesce(queries, F.lit(False)).alias("is_query"),
    )
    n, n_queries = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.col("is_query").cast("int")), F.lit(0))).first()
    # Hashing fills blocks unevenly by chance; this leaves room below the limit of 16-bit ranks.
    row_blocks, query_blocks = max(1, -(-n // ROWS_PER_BLOCK)), max(1, -(-n_queries // QUERIES_PER_BLOCK))
    block = lambda count, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    indexed = rows.select("id", "vector", "dimensions", block(row_blocks, 1).alias("r"), every(query_blocks).alias("q"))
    asked = rows.where("is_query").select("id", "vector", "dimensions", block(query_blocks, 2).alias("q"), every(row_blocks).alias("r"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        def arrays(table):
            ids, first = np.unique(table["id"].to_numpy(), return_index=True)
            values = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
            return ids, values.reshape(table.num_rows, -1)[first]

        out = []
        if left.num_rows and right.num_rows:
            (ids, values), (query_ids, query_values) = arrays(left), arrays(right)
            index = Block(ids, values)
            for start in range(0, len(query_ids), QUERIES_AT_ONCE):
                part = slice(start, start + QUERIES_AT_ONCE)
                found, scores = zip(*index.search(query_ids[part], query_values[part], k))
                out.append((query_ids[part].repeat([len(f) for f in found]), np.concatenate(found), np.concatenate(scores)))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    keys = ["dimensions", "r", "q"]
    found = indexed.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str, k: int = 20, every: int = 20) -> DataFrame:
    """The ``k`` nearest embeddings of each one whose id is a multiple of ``every``."""
    return nearest(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % every == 0, k)
