"""Paging and ordinal positions.

* ``page``: LIMIT/OFFSET over a total order (top-k per partition, then merge).
* ``keyset_page``: deep paging from a sort key, reading no skipped rows.
* ``positions``: 1-based position of every row in a total order, optionally
  within groups, computed without moving a whole table or group into one task.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claustro.functions.labels import PAGE_SIZE, total_pages
from claustro.session import checkpoint_root

_PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def page_number(page: int | None) -> int:
    """Pages start at 1; anything below is page 1."""
    return max(1, int(page or 1))


def page(df: DataFrame, order: list[Column], page_no: int, per_page: int = PAGE_SIZE) -> DataFrame:
    """Rows (page-1)*per_page+1 .. page*per_page of a total order."""
    offset = (page_number(page_no) - 1) * per_page
    return df.orderBy(*order).offset(offset).limit(per_page)


def with_page_totals(page_df: DataFrame, matches: DataFrame, per_page: int = PAGE_SIZE) -> DataFrame:
    """Attach total (number of matching rows) and total_pages to every row of a page.
    The count runs as a scalar subquery over the matches, not as a join."""
    total = matches.select(F.count(F.lit(1))).scalar()
    return page_df.withColumn("total", total.cast("bigint")).withColumn("total_pages", total_pages(F.col("total"), per_page))


def keyset_page(df: DataFrame, after: Column, order: list[Column], n: int, position: str | None = None) -> DataFrame:
    """The first n rows strictly after a sort key: ``after`` is the predicate
    'row comes after the key'; the scan prunes with it and keeps a top-n."""
    top = df.filter(after).orderBy(*order).limit(n)
    if position:
        # at most n rows reach this window
        top = top.withColumn(position, F.row_number().over(Window.orderBy(*order)))
    return top


def positions(df: DataFrame, order: list[Column], name: str, within: list[str] | None = None, kind: str = "int") -> DataFrame:
    """Add a 1-based position of each row in ``order`` (within ``within`` groups).

    The rows are range-partitioned and sorted by (within, order); each partition
    numbers its rows locally, a tiny table of per-partition counts gives the
    offsets, and a group's positions are shifted by the position of its first row.
    That is looked up by partition and group, so a large group spans several
    partitions instead of one task there too. The sorted rows
    are checkpointed so both passes see the same partitioning."""
    checkpoint_root(df.sparkSession)
    within = within or []
    keys = [F.col(c) for c in within] + list(order)
    numbered = df.orderBy(*keys).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _PARTITION_SHIFT)
    local = F.col("_mid").bitwiseAND((1 << _PARTITION_SHIFT) - 1)
    counts = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
    )
    # one row per partition of the sorted table: bounded by the partition count
    out = (numbered.withColumn("_part", part).withColumn("_local", local)
           .join(F.broadcast(offsets), "_part")
           .withColumn("_pos", F.col("_off") + F.col("_local") + 1))
    if within:
        # a group has at most one row per partition in this window
        first = (out.groupBy("_part", *within).agg(F.min("_pos").alias("_start"))
                 .withColumn("_first", F.min("_start").over(Window.partitionBy(*within))))
        out = out.join(first, [out[c].eqNullSafe(first[c]) for c in ["_part", *within]]).select(
            out["*"], (F.col("_pos") - F.col("_first") + 1).alias("_rel"))
        pos = F.col("_rel")
    else:
        pos = F.col("_pos")
    return out.withColumn(name, pos.cast(kind)).drop("_mid", "_part", "_local", "_off", "_pos", "_rel", "_first")


def kth_row(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The row at 0-based offset k of a total order (LIMIT 1 OFFSET k): a top-(k+1)."""
    return df.orderBy(*order).offset(k).limit(1)


def attach_by_rank(df: DataFrame, order: list[Column], values: DataFrame, rank_col: str, value_cols: list[str]) -> DataFrame:
    """Set columns of the rows at given 1-based positions of a total order from a
    (rank, values...) table; other rows keep their values (null-safe: a listed
    null value is set). The values table is small by nature (a keyed list), so only the
    rows up to its last rank are sorted out and numbered; they are found again by
    the columns of ``order``, which are plain and ascending."""
    last = values.agg(F.max(rank_col)).first()[0] or 0
    key = [f"_o{k}" for k in range(len(order))]
    top = df.select(*[c.alias(k) for c, k in zip(order, key)]).orderBy(*key).limit(last)
    top = top.withColumn("_rank", F.row_number().over(Window.orderBy(*key)))  # at most `last` rows reach this window
    listed = top.join(values.select(F.col(rank_col).alias("_rank"), *[F.col(c).alias(f"_v_{c}") for c in value_cols]), "_rank").drop("_rank")
    same = functools.reduce(Column.__and__, [c.eqNullSafe(F.col(k)) for c, k in zip(order, key)])
    j = df.join(listed.withColumn("_hit", F.lit(True)), same, "left")
    for c in value_cols:
        j = j.withColumn(c, F.when(F.col("_hit").isNotNull(), F.col(f"_v_{c}")).otherwise(F.col(c)))
    return j.select(*df.columns)
