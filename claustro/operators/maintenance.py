"""Snapshot maintenance: each operation is old snapshot x changes -> new snapshot.

Upserts, restricted and cascading deletes, schema extension with defaults, the
net difference between two snapshots, and set-based checks of the declared table
rules. Everything is joins and aggregations; nothing loops over rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def upsert(snapshot: DataFrame, rows: DataFrame, key: list[str], order: list[str] | None = None) -> DataFrame:
    """INSERT ... ON CONFLICT DO UPDATE: the new rows win by key; applying the same
    rows again gives the same snapshot. Repeated keys among ``rows`` keep the last
    by ``order`` (or any one when no order is given)."""
    if order:
        latest = rows.groupBy(*key).agg(F.max_by(F.struct(*rows.columns), F.struct(*[F.col(c) for c in order])).alias("_r"))
        rows = latest.select("_r.*")
    else:
        rows = rows.dropDuplicates(key)
    kept = snapshot.join(rows.select(*key), key, "left_anti")
    return kept.unionByName(rows.select(*snapshot.columns))


def delete_keys(table: DataFrame, keys: DataFrame, col: str, key_col: str | None = None) -> DataFrame:
    """Rows of ``table`` whose ``col`` is not among the keys (anti-join)."""
    k = keys.select(F.col(key_col or col).alias("_k")).distinct()
    return table.join(k, table[col] == k["_k"], "left_anti")


def delete_cascade(parent: DataFrame, pk: str, children: dict[str, tuple[DataFrame, str]], deleted: DataFrame) -> dict:
    """Delete parent keys and every child row naming them. Returns the new
    snapshots by name ('parent' and each child name)."""
    out = {"parent": delete_keys(parent, deleted, pk)}
    for name, (child, fk) in children.items():
        out[name] = delete_keys(child, deleted, fk, pk)
    return out


def changed_keys_of(table: DataFrame, key: str, changes: DataFrame) -> DataFrame:
    """Which key changes (old, new) a table accepts, all applied at once: (old, new, aceptado).

    A change is refused if the table holds the new key beforehand or if several changes ask for
    it; changes of keys that the table lacks are left out."""
    held = table.select(F.col(key).alias("new"), F.lit(True).alias("_held")).distinct()
    wanted = changes.groupBy("new").agg((F.count(F.lit(1)) > 1).alias("_several"))
    real = changes.join(table.select(F.col(key).alias("old")), "old", "left_semi")
    return (real.join(held, "new", "left").join(wanted, "new")
            .select("old", "new", (F.col("_held").isNull() & ~F.col("_several")).alias("aceptado")))


def with_changed_keys(df: DataFrame, changes: dict[str, DataFrame]) -> DataFrame:
    """Rows of a table, parent or child alike, with the accepted new keys (old, new) of each named column.

    The keys before the change stay in `<column>_anterior`."""
    for key, accepted in changes.items():
        new = accepted.select(F.col("old").alias("_old"), F.col("new").alias("_new"))
        df = (df.withColumnRenamed(key, f"{key}_anterior").join(new, F.col(f"{key}_anterior") == F.col("_old"), "left")
              .withColumn(key, F.coalesce("_new", f"{key}_anterior")).drop("_old", "_new"))
    return df


def add_columns(df: DataFrame, defaults: dict[str, tuple[T.DataType, object]]) -> DataFrame:
    """Schema evolution: add each missing column with its default; present columns
    are left untouched (a no-op on an already extended table)."""
    for name, (dtype, default) in defaults.items():
        if name not in df.columns:
            df = df.withColumn(name, F.lit(default).cast(dtype))
    return df


def null_safe_differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def snapshot_diff(old: DataFrame, new: DataFrame, key: str, compare: list[str], struct_fields: dict[str, list[str]] = None) -> DataFrame:
    """Net INSERT / UPDATE / DELETE events between two snapshots (full outer join
    on the key, null-safe column comparison; struct columns compare field by field).
    Intermediate and no-op changes are invisible by construction."""
    struct_fields = struct_fields or {}
    o = old.select(F.col(key).alias("_k"), F.lit(True).alias("_in_old"), *[F.col(c).alias(f"o_{c}") for c in compare])
    n = new.select(F.col(key).alias("_k"), F.lit(True).alias("_in_new"), *[F.col(c).alias(f"n_{c}") for c in compare])
    j = o.join(n, "_k", "full_outer")
    diffs = []
    for c in compare:
        if c in struct_fields:
            differs = F.lit(False)
            for fld in struct_fields[c]:
                differs = differs | null_safe_differs(F.col(f"o_{c}")[fld], F.col(f"n_{c}")[fld])
        else:
            differs = null_safe_differs(F.col(f"o_{c}"), F.col(f"n_{c}"))
        diffs.append(F.when(differs, F.lit(c)))
    changed = F.array_sort(F.filter(F.array(*diffs), lambda x: x.isNotNull()))
    op = (F.when(F.col("_in_old").isNull(), F.lit("INSERT"))
          .when(F.col("_in_new").isNull(), F.lit("DELETE"))
          .when(F.size(changed) > 0, F.lit("UPDATE")))
    empty = F.array().cast("array<string>")
    return (j.select(F.col("_k").alias(key), op.alias("operacion"),
                     F.when(op == "UPDATE", changed).otherwise(empty).alias("columnas_cambiadas"))
            .filter(F.col("operacion").isNotNull()))


def rows_sharing_value(df: DataFrame, cols: list[str], id_col: str = "id") -> DataFrame:
    """Ids of rows whose non-null value of ``cols`` (together) is held by another
    row: values are counted first (partial aggregation), only repeated values are
    joined back."""
    present = df.filter(F.lit(True) if not cols else F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in cols)))
    repeated = present.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).drop("_n")
    return present.join(repeated, cols, "left_semi").select(id_col)
