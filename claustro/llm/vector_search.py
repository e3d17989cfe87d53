"""Nearest neighbours by inner product, with cross-polytope hashing.

A fast pseudo-random rotation (random signs and a Hadamard transform, three times)
turns a vector, and the signed axis nearest to the result is its bucket. Each table has
a rotation of its own. A query looks into the buckets of its nearest few axes in every
table, and what it finds there is ranked by the exact inner product.

Vectors and queries are dealt out in blocks of bounded size, and each pair of blocks is
one task's work, so neither set has to fit anywhere whole. How many buckets a query
looks into is measured beforehand on a few queries searched exhaustively.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claustro.llm.corpus import table

TABLES = 20
#: Rows in a block of vectors or queries: 8 MB as doubles of 64 components.
BLOCK_ROWS = 16_384
#: Queries searched exhaustively to choose the number of buckets, and the recall aimed at.
MEASURED_QUERIES, RECALL = 100, 0.97


def rotated(vectors: np.ndarray, seed: int) -> np.ndarray:
    """The vectors after three rounds of random signs and a Hadamard transform; the length must be a power of two."""
    count, size = vectors.shape
    signs = np.random.default_rng(seed).integers(0, 2, (3, size)) * 2.0 - 1
    for sign in signs:
        vectors, half = vectors * sign, 1
        while half < size:
            pairs = vectors.reshape(count, -1, 2, half)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(count, size)
            half *= 2
        vectors /= np.sqrt(size)
    return vectors


def axis_order(vectors: np.ndarray, seed: int) -> np.ndarray:
    """For each vector, the signed axes from nearest to farthest; the first is its bucket."""
    turned = rotated(vectors, seed)
    return np.argsort(-np.concatenate([turned, -turned], 1), 1, kind="stable")


def buckets(vectors: np.ndarray, seed: int) -> np.ndarray:
    turned = rotated(vectors, seed)
    axis = np.abs(turned).argmax(1)
    return axis + turned.shape[1] * (turned[np.arange(len(turned)), axis] < 0)


def _padded(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The vectors as doubles, and unit vectors of a length that is a power of two."""
    rows = column.combine_chunks()
    exact = rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)
    size = 1 << max(0, exact.shape[1] - 1).bit_length()
    largest = np.abs(exact).max(1, keepdims=True)
    unit = exact / largest
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    return exact, np.pad(unit, ((0, 0), (0, size - exact.shape[1])))


def _search(k: int, probes: int):
    """The k best of a block's vectors for each query of a block, and the bucket, in the order tried, that held each."""

    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score", "probe"]
        found: list[list[np.ndarray]] = [[], [], [], []]
        if vectors.num_rows and queries.num_rows:
            vectors = vectors.sort_by("id")
            (exact, unit), (asked, asked_unit) = _padded(vectors["v"]), _padded(queries["v"])
            ids, asked_ids = vectors["id"].to_numpy(), queries["id"].to_numpy()
            codes = [buckets(unit, t) for t in range(TABLES)]
            width = 2 * unit.shape[1]
            for at in range(0, len(asked), 512):
                part = asked_unit[at:at + 512]
                place = np.empty((TABLES, len(part), width), np.int16)
                for t in range(TABLES):
                    np.put_along_axis(place[t], axis_order(part, t), np.arange(width, dtype=np.int16)[None], 1)
                for q in range(len(part)):
                    first = place[0, q][codes[0]]
                    for t in range(1, TABLES):
                        np.minimum(first, place[t, q][codes[t]], out=first)
                    near = np.flatnonzero((first < probes) & (ids != asked_ids[at + q]))
                    if not len(near):
                        continue
                    # Summed row by row in one order, so that equal vectors have equal scores.
                    score = (exact[near] * asked[at + q]).sum(1)
                    if len(near) > k:
                        best = np.flatnonzero(score >= np.partition(score, -k)[-k])
                        near, score = near[best], score[best]
                    order = np.lexsort((ids[near], -score))[:k]
                    for out, x in zip(found, (np.full(len(order), asked_ids[at + q]), ids[near][order], score[order], first[near][order])):
                        out.append(x)
        kinds = [np.int64, np.int64, np.float64, np.int32]
        return pa.table({n: np.concatenate(f).astype(t) if f else np.zeros(0, t) for n, f, t in zip(names, found, kinds)})

    return run


def _usable(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Ids and vectors, without vectors that are null, empty, zero, or hold a null or non-finite component."""
    v = F.col(vector_col).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (rows.select(F.col(id_col).cast("long").alias("id"), v.alias("v")).where("id is not null and v is not null")
            .where(finite & F.exists("v", lambda x: x != 0)).withColumn("size", F.size("v")).dropDuplicates(["id", "v"]))


def _best(vectors: DataFrame, queries: DataFrame, blocks: int, query_blocks: int, k: int, probes: int) -> DataFrame:
    spread = lambda rows, own, n, other, m: (rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n)).cast("int"))
                                             .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1)))))
    keys = ["size", "block", "query_block"]
    pairs = (spread(vectors, "block", blocks, "query_block", query_blocks).groupBy(*keys)
             .cogroup(spread(queries, "query_block", query_blocks, "block", blocks).groupBy(*keys))
             .applyInArrow(_search(k, probes), "query_id long, vec_id long, score double, probe int"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            recall: float = RECALL) -> DataFrame:
    """For each query the k vectors of largest inner product found: (query_id, rank, vec_id, score).

    Ties go to the smaller id, and a vector with the query's own id is no candidate.
    Vectors that are null, zero, or hold a null or non-finite component take no part;
    vectors of other lengths than the query's are not compared with it. Repeated rows
    count once.
    """
    vectors, queries = _usable(vectors, id_col, vector_col), _usable(queries, id_col, vector_col)
    blocks, query_blocks = (max(1, -(-rows.count() // BLOCK_ROWS)) for rows in (vectors, queries))
    few = queries.orderBy(F.xxhash64("id")).limit(MEASURED_QUERIES)
    every = np.iinfo(np.int16).max
    needed = _best(vectors, few, blocks, 1, k, every).agg(F.percentile("probe", F.lit(recall))).first()[0]
    probes = int(np.ceil(needed or 0)) + 1
    return _best(vectors, queries, blocks, query_blocks, k, probes).select("query_id", "rank", "vec_id", "score")


def neighbours_of_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every embedding whose id is divisible by 20."""
    rows = table(spark, data_dir, "embeddings")
    return nearest(rows, rows.where("vec_id % 20 = 0"))
