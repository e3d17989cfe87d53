"""Change feeds of the subject and professor tables, taken from the audit log.

A feed's changes apply per record in order of time, under the rules of the database:
required fields, subjects of known professors only, and no delete of a record that
others name. Refused changes alter nothing and are reported with their reason. Each
job gives the new table; write_record_changes also stores the refused changes, an audit
trail of what was done and the values that several resulting records share."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claustro.functions.json_i18n import row_json
from claustro.functions.json_values import json_object
from claustro.operators.changes import after_image, audit_operation, replay, touched
from claustro.sources.tables import REQUIRED, SCHEMAS, load, save_snapshot


@dataclass(frozen=True)
class Feed:
    """How a table takes changes: columns kept from the replaced row with their values for a new one, references to
    other tables (column, table), the table and column that name its records, and the column that should be unique."""

    table: str
    kept: dict[str, str | None]
    references: tuple[tuple[str, str], ...]
    named_by: tuple[str, str]
    distinct: str

    @property
    def columns(self) -> list[str]:
        return [f.name for f in SCHEMAS[self.table].fields]

    @property
    def image(self) -> list[str]:
        return [c for c in self.columns if c != "id" and c not in self.kept]


SUBJECTS = Feed("asignaturas", {"nombre_i18n": "{}", "aula": None}, (("profesor_id", "profesores"),), ("matriculas", "asignatura_id"), "codigo")
PROFESSORS = Feed("profesores", {}, (), ("asignaturas", "profesor_id"), "email")


def record_changes(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """The feed's changes (auditoria_id, id, op, fecha_hora, the new values) with the reason why a change is refused.

    Reasons: datos (no JSON object), nulo (a required field is missing), the name of a reference
    column whose record doesn't exist, en_uso (a delete of a record that others name)."""
    log = load(spark, data_dir, "auditoria").where((F.col("tabla") == feed.table) & F.col("registro_id").isNotNull() & F.col("fecha_hora").isNotNull())
    schema, new = SCHEMAS[feed.table], F.col("_new")
    values = [F.try_variant_get(F.try_element_at(new, F.lit(c)), "$", schema[c].dataType.simpleString()).alias(c) for c in feed.image]
    rows = (log.withColumn("_new", json_object("datos_nuevos"))
            .select(F.col("id").alias("auditoria_id"), F.col("registro_id").alias("id"), F.col("operacion").alias("op"), "fecha_hora",
                    new.isNotNull().alias("_object"), *values))
    missing = F.lit(False)
    for c in REQUIRED[feed.table]:
        missing = missing | F.col(c).isNull()
    sets = F.col("op").isin("INSERT", "UPDATE")
    reason = F.when(sets & ~F.col("_object"), F.lit("datos")).when(sets & missing, F.lit("nulo"))
    for column, table in feed.references:
        known = load(spark, data_dir, table).select(F.col("id").alias(f"_{column}")).distinct()
        rows = rows.join(known, F.col(column) == F.col(f"_{column}"), "left")
        reason = reason.when(sets & F.col(column).isNotNull() & F.col(f"_{column}").isNull(), F.lit(column))
    child, key = feed.named_by
    deletes = rows.where(F.col("op") == "DELETE").select(F.col("id").alias("_used")).distinct()
    used = load(spark, data_dir, child).select(F.col(key).alias("_used")).join(deletes, "_used", "left_semi").distinct()
    rows = rows.join(used, F.col("id") == F.col("_used"), "left")
    reason = reason.when((F.col("op") == "DELETE") & F.col("_used").isNotNull(), F.lit("en_uso"))
    return rows.select("auditoria_id", "id", "op", "fecha_hora", *feed.image, reason.alias("motivo"))


def _whole_row(feed: Feed, row: Column) -> list[Column]:
    """The table's columns from a replayed row; a new row has its defaults in the kept columns."""
    kept = row["_kept_columns"]
    value = {c: F.when(kept.isNull(), F.lit(new)).otherwise(kept[c]) for c, new in feed.kept.items()}
    return [value.get(c, row[c]).cast(SCHEMAS[feed.table][c].dataType).alias(c) for c in feed.columns]


def _events(table: DataFrame, changes: DataFrame, feed: Feed) -> DataFrame:
    base = table.withColumn("_kept_columns", F.struct(F.lit(True).alias("_old"), *feed.kept))
    valid = changes.where("motivo is null").drop("motivo")
    return replay(base, valid, "id", feed.image, ["_kept_columns"], "fecha_hora", "auditoria_id")


def changed_table(table: DataFrame, changes: DataFrame, feed: Feed) -> DataFrame:
    """The table after the changes: untouched rows as stored, touched ones in their final state."""
    final = _events(table, changes, feed).where("_ord = 2")
    kept = table.join(final.select("id"), "id", "left_anti").select(*feed.columns)
    return kept.unionByName(final.where("existia").select(*_whole_row(feed, F.col("antes"))))


def change_trail(table: DataFrame, changes: DataFrame, feed: Feed) -> DataFrame:
    """One row per change that touched a record, with the row before and after as JSON."""
    events = _events(table, changes, feed).where((F.col("_ord") == 1) & touched())
    after = after_image("id", feed.image, ["_kept_columns"])
    return events.select(
        "auditoria_id", F.lit(feed.table).alias("tabla"), audit_operation().alias("operacion"), F.col("id").alias("registro_id"),
        F.when(F.col("existia"), row_json(*_whole_row(feed, F.col("antes")))).alias("datos_anteriores"),
        F.when(F.col("op") != "DELETE", row_json(*_whole_row(feed, after))).alias("datos_nuevos"), "fecha_hora")


def shared_values(table: DataFrame, column: str) -> DataFrame:
    """Values of a column that several rows have, with how many."""
    return table.groupBy(column).agg(F.count(F.lit(1)).alias("registros")).where((F.col("registros") > 1) & F.col(column).isNotNull())


def write_record_changes(spark: SparkSession, data_dir: str, feed: Feed, out_dir: str) -> dict[str, str]:
    """Write the new table, the refused changes, the audit trail and the shared values; the same feed writes the same rows."""
    table, changes = load(spark, data_dir, feed.table), record_changes(spark, data_dir, feed)
    snapshot = save_snapshot(changed_table(table, changes, feed), f"{out_dir}/{feed.table}")
    return {"snapshot": snapshot,
            "refused": save_snapshot(changes.where("motivo is not null").select("auditoria_id", "id", "op", "motivo"), f"{out_dir}/rechazados"),
            "trail": save_snapshot(change_trail(table, changes, feed), f"{out_dir}/auditoria"),
            "shared": save_snapshot(shared_values(spark.read.schema(SCHEMAS[feed.table]).parquet(snapshot), feed.distinct), f"{out_dir}/compartidos")}


def apply_subject_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return changed_table(load(spark, data_dir, "asignaturas"), record_changes(spark, data_dir, SUBJECTS), SUBJECTS)


def apply_professor_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return changed_table(load(spark, data_dir, "profesores"), record_changes(spark, data_dir, PROFESSORS), PROFESSORS)
