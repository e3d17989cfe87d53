"""Parent rows with the number of child rows naming them (zero included).

The child side is aggregated first (map-side partial counts, so a hot key
costs one partial row per task), then left-joined to the parent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def child_counts(child: DataFrame, fk: str, name: str) -> DataFrame:
    return child.filter(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("_fk")).agg(F.count(F.lit(1)).alias(name))


def with_child_count(parent: DataFrame, child: DataFrame, fk: str, name: str, pk: str = "id") -> DataFrame:
    counts = child_counts(child, fk, name)
    return (parent.join(counts, parent[pk] == counts["_fk"], "left")
            .drop("_fk").withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("bigint")))


def with_child_count_of_page(page: DataFrame, child: DataFrame, fk: str, name: str, pk: str = "id") -> DataFrame:
    """The same for one page of parents: only child rows that name a shown parent are
    counted. The keys sent to all tasks are as many as the page has rows."""
    shown = page.select(F.col(pk).alias("_shown"))
    return with_child_count(page, child.join(F.broadcast(shown), F.col(fk) == F.col("_shown"), "left_semi"), fk, name, pk)
