"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from claustro.session import checkpoint_root, scratch_path


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows of df, written to the session's shared checkpoint folder, with no lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """The rows of df, written as Parquet to the shared checkpoint folder.

    This cuts the lineage. Unlike a checkpoint, a written table is computed once and has
    a size that the planner reads, so it broadcasts a small one and shuffles a large one."""
    path = scratch_path(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of `edges` (u, v) is connected to: (node, component).

    Each round links every node's larger neighbours, then its smaller ones, to the
    smallest node next to it, until every component is a star. Only per-node minimums
    are gathered, so a node with very many neighbours needs no large group; rounds
    grow with the logarithm of the longest path.
    """
    edges = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u != v").distinct()
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        edges = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
        low = edges.groupBy("u").agg(F.min("v").alias("m"))
        linked = edges.join(low, "u")
        seen = Observation()
        edges = stored(linked.select(F.col("v").alias("u"), F.col("m").alias("v")).union(linked.select("u", "m"))
                       .where("u != v").distinct()
                       .observe(seen, F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("sum")))
        if seen.get == before:
            break
        before = seen.get
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select(F.col("v"), F.col("v")).distinct())
