"""Mixing sources to target weights by balanced sampling.

Every source gets a target share of the mix.  Its documents are taken whole, as
often as the target asks: the whole part of target / size for all of them, and the
rest by a draw.  The draw uses the cube method: inclusion probabilities move
through the null space of two constraints (number of documents and of words), so
both totals stay exact until only a few documents are undecided; for these the
choice that comes closest is taken.  Large sources move in chunks, whose undecided
documents meet again in the next step.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import documents, stored

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_COPIES = 2.0
CHUNK_DOCUMENTS = 2048
SEED = 11
TINY = 1e-9
WORD = r"[^\x20\x09-\x0D]+"


def targets(sizes: np.ndarray, weights: np.ndarray, total: float, most_copies: float = MOST_COPIES) -> np.ndarray:
    """``total`` shared by weight; no share exceeds ``most_copies`` times its size, and what
    is over goes to the others by weight until none is above."""
    limits = most_copies * sizes.astype(float)
    share = np.zeros(len(sizes))
    is_open = (weights > 0) & (limits > 0)
    while is_open.any():
        rest = total - limits[~is_open & (weights > 0)].sum()
        share[is_open] = rest * weights[is_open] / weights[is_open].sum()
        above = is_open & (share > limits)
        if not above.any():
            break
        share[above] = limits[above]
        is_open &= ~above
    return share


def flight(sizes: np.ndarray, chances: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move ``chances`` to 0 or 1, keeping their sum and their sum weighted by size, until at
    most two are left between."""
    chances = chances.astype(float).copy()
    active: list[int] = []
    draws = rng.random(2 * len(chances) + 4)
    for n, unit in enumerate(np.flatnonzero((chances > TINY) & (chances < 1 - TINY)).tolist()):
        active.append(unit)
        if len(active) < 3:
            continue
        x, y, z = sizes[active]
        # Orthogonal to (1, 1, 1) and to the sizes; equal sizes leave more freedom.
        move = (float(z - y), float(x - z), float(y - x)) if x != y or y != z else (1.0, -1.0, 0.0)
        p = [chances[i] for i in active]
        up = min((1 - q) / m if m > 0 else -q / m for q, m in zip(p, move) if m)
        down = min(q / m if m > 0 else (q - 1) / m for q, m in zip(p, move) if m)
        step = up if draws[n] * (up + down) < down else -down
        for i, q, m in zip(active, p, move):
            q += step * m
            chances[i] = 0.0 if q < TINY else 1.0 if q > 1 - TINY else q
        active = [i for i in active if 0 < chances[i] < 1]
    return chances


def landing(sizes: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Decide the few chances still between 0 and 1 so that the size taken comes closest to what they promise."""
    chances = chances.copy()
    left = np.flatnonzero((chances > 0) & (chances < 1))
    if len(left):
        promised = float(sizes[left] @ chances[left])
        chances[left] = min(product((0, 1), repeat=len(left)), key=lambda c: abs(float(sizes[left] @ np.array(c)) - promised))
    return chances


def mix(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    seed: int = SEED,
) -> DataFrame:
    """How often each document goes into the mix.

    Sources by code point, NULL last, get ``weights`` in turn and together
    ``total_share`` of all words.  Returns ``doc_id, source, size`` (words), ``copies,
    source_size, target``, one row per input row.  Documents without words are never
    taken; repeated rows are drawn separately.  The same rows give the same mix, however
    they are partitioned.  An empty input gives no rows.
    """
    size = F.regexp_count(F.coalesce(F.col(text_column).cast("string"), F.lit("")), F.lit(WORD)).cast("long")
    rows = stored(docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(source_column).cast("string").alias("source"), size.alias("size")
    ), "sizes")
    # One row per source: the mix gives each a weight of its own.
    found = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n")).collect()
    found.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode("utf-8")))
    if not found:
        return rows.select("doc_id", "source", "size", F.lit(0).cast("long").alias("copies"),
                           F.lit(0).cast("long").alias("source_size"), F.lit(0.0).alias("target"))
    totals = np.array([r["source_size"] for r in found], dtype=float)
    share = targets(totals, np.resize(np.array(weights, float), len(found)), total_share * totals.sum())
    table = [(r["source"], r["source_size"], float(t), max(1, -(-r["n"] // CHUNK_DOCUMENTS))) for r, t in zip(found, share)]
    by_source = rows.sparkSession.createDataFrame(table, "name string, source_size long, target double, chunks long")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = rows.join(F.broadcast(by_source), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    rows = rows.withColumn("rate", F.when(F.col("size") > 0, rate).otherwise(0.0)).withColumn("chance", F.expr("rate - floor(rate)"))

    columns = ["doc_id", "source", "size", "source_size", "target", "rate", "chance"]
    schema = "doc_id long, source string, size long, source_size long, target double, rate double, chance double"

    def moved(last: bool):
        def move(group: pd.DataFrame) -> pd.DataFrame:
            group = group.sort_values(["draw", "doc_id", "size"], ignore_index=True)
            rng = np.random.default_rng([seed, int(group["draw"].iloc[0]) & (1 << 63) - 1])
            sizes = group["size"].to_numpy()
            chances = flight(sizes, group["chance"].to_numpy(), rng)
            group["chance"] = landing(sizes, chances) if last else chances
            return group[columns]

        return move

    decided, chunks = None, max(t[3] for t in table)
    while True:
        chunked = rows.withColumn("draw", F.xxhash64("doc_id", "size", F.lit(seed))).withColumn("chunk", F.pmod("draw", F.col("chunks")))
        after = chunked.groupBy("source", "chunk").applyInPandas(moved(chunks == 1), schema)
        if chunks == 1:
            decided = after if decided is None else decided.union(after)
            break
        after = stored(after, "flight")
        whole = after.where("chance in (0, 1)")
        decided = whole if decided is None else decided.union(whole)
        # At most two documents of each chunk are undecided.
        chunks = -(-2 * chunks // CHUNK_DOCUMENTS)
        rows = after.where("chance not in (0, 1)").withColumn("chunks", F.lit(chunks))
    copies = F.expr("cast(floor(rate) + chance as bigint)")
    return decided.select("doc_id", "source", "size", copies.alias("copies"), "source_size", "target")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The mix of all documents: words taken from each, and its source's target."""
    return mix(documents(spark, root)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source"
    )
