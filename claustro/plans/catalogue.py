"""Catalogue maintenance: part drawings upsert, cascading part deletes, subject
repricing, schema extension with defaults, and enrolment cancellation with refunds.

Each operation takes the snapshot(s) and the change list as DataFrames and
returns the new snapshot(s); the ``write_*`` helpers store them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claustro.functions import labels
from claustro.operators.maintenance import add_columns, changed_keys_of, delete_cascade, upsert, with_changed_keys
from claustro.sources.tables import POINT, RING, load, save_snapshot

SUBJECT_DEFAULTS = {
    "precio": (T.DecimalType(8, 2), "150.00"),
    "limite_alumnos": (T.IntegerType(), 30),
    "nombre_i18n": (T.StringType(), "{}"),
    "aula": (RING, None),
}
STUDENT_DEFAULTS = {
    "saldo": (T.DecimalType(10, 2), "1000.00"),
    "geom": (POINT, None),
}
PART_TABLES = ("piezas", "proveedor_piezas", "planos")


def upsert_drawings(planos: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Insert or replace drawings by part id; the same rows applied twice give the
    same table."""
    return upsert(planos, new_rows.select("part_id", "file_extension", "drawing_data"), ["part_id"])


def write_part_drawings(planos: DataFrame, new_rows: DataFrame, out_path: str) -> str:
    return save_snapshot(upsert_drawings(planos, new_rows), out_path)


def cascade_parts(piezas: DataFrame, proveedor_piezas: DataFrame, planos: DataFrame, deleted: DataFrame) -> dict:
    """New snapshots of the three part tables without the deleted part ids."""
    after = delete_cascade(piezas, "part_id", {"proveedor_piezas": (proveedor_piezas, "part_id"),
                                               "planos": (planos, "part_id")}, deleted.select("part_id"))
    return {"piezas": after["parent"], "proveedor_piezas": after["proveedor_piezas"], "planos": after["planos"]}


def cascade_counts(before: dict, after: dict) -> DataFrame:
    """Rows before and after per table."""
    rows = None
    for t in PART_TABLES:
        r = (before[t].select(F.lit(1).alias("_b"), F.lit(0).alias("_a"))
             .unionByName(after[t].select(F.lit(0).alias("_b"), F.lit(1).alias("_a")))
             .agg(F.lit(t).alias("tabla"), F.coalesce(F.sum("_b"), F.lit(0)).cast("bigint").alias("antes"),
                  F.coalesce(F.sum("_a"), F.lit(0)).cast("bigint").alias("despues")))
        rows = r if rows is None else rows.unionByName(r)
    return rows


def write_parts_cascade(after: dict, out_dir: str) -> dict[str, str]:
    return {t: save_snapshot(df, f"{out_dir}/{t}") for t, df in after.items()}


KEY_TABLES = {"piezas": ["part_id"], "proveedores": ["vendor_id"], "proveedor_piezas": ["vendor_id", "part_id"], "planos": ["part_id"]}


def renumbered(tables: dict[str, DataFrame], part_changes: DataFrame, vendor_changes: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """The four catalogue tables with changed part and vendor keys, and the refused changes (tabla, anterior, nuevo).

    Changes are (old, new), all at once. Links and drawings follow the part or vendor that
    they name, so none is lost; earlier keys are kept in columns ending in _anterior."""
    parts = changed_keys_of(tables["piezas"], "part_id", part_changes)
    vendors = changed_keys_of(tables["proveedores"], "vendor_id", vendor_changes)
    accepted = {"part_id": parts.where("aceptado"), "vendor_id": vendors.where("aceptado")}
    refused = [d.where("not aceptado").select(F.lit(t).alias("tabla"), F.col("old").alias("anterior"), F.col("new").alias("nuevo"))
               for t, d in (("piezas", parts), ("proveedores", vendors))]
    return {t: with_changed_keys(tables[t], {k: accepted[k] for k in keys}) for t, keys in KEY_TABLES.items()}, refused[0].union(refused[1])


def key_report(changed: dict[str, DataFrame]) -> DataFrame:
    """One row per row of the renumbered tables: its keys after and before."""
    report = None
    for name, df in changed.items():
        columns = [F.col(c) if c in df.columns else F.lit(None).cast("bigint").alias(c)
                   for c in ("vendor_id", "part_id", "vendor_id_anterior", "part_id_anterior")]
        rows = df.select(F.lit(name).alias("tabla"), *columns)
        report = rows if report is None else report.unionByName(rows)
    return report


def write_renumbered(tables: dict[str, DataFrame], part_changes: DataFrame, vendor_changes: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the four tables with their new keys, and the refused key changes."""
    changed, refused = renumbered(tables, part_changes, vendor_changes)
    paths = {t: save_snapshot(df.select(*tables[t].columns), f"{out_dir}/{t}") for t, df in changed.items()}
    return paths | {"refused": save_snapshot(refused, f"{out_dir}/rechazados")}


def read_drawing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Image files of a folder named `<part id>.<extension>`: (archivo, part_id, file_extension, bytes, drawing_data, modificado).

    A file whose name gives no part id, or no extension of 1 to 5 characters, has a null part_id. Spark's reader passes over empty files."""
    files = spark.read.format("binaryFile").load(folder)
    name = F.element_at(F.split("path", "/"), -1)
    extension = F.regexp_extract(name, r"^\d{1,18}\.([^.]{1,5})$", 1)
    part = F.when(extension != "", F.regexp_extract(name, r"^(\d+)", 1).cast("bigint"))
    return files.select(name.alias("archivo"), part.alias("part_id"), F.when(extension != "", extension).alias("file_extension"),
                        F.col("length").alias("bytes"), F.col("content").alias("drawing_data"), F.col("modificationTime").alias("modificado"))


def imported_drawings(files: DataFrame, piezas: DataFrame) -> DataFrame:
    """Well-named files with whether their part exists (cargada). Of several files of a part the newest counts, then the last by name."""
    newest = F.max_by(F.struct("archivo", "file_extension", "bytes", "drawing_data"), F.struct("modificado", "archivo"))
    rows = files.where("part_id is not null").groupBy("part_id").agg(newest.alias("f")).select("part_id", "f.*")
    known = piezas.select("part_id", F.lit(True).alias("_known")).distinct()
    return rows.join(known, "part_id", "left").select("part_id", "file_extension", "bytes", "drawing_data",
                                                      F.col("_known").isNotNull().alias("cargada"), "archivo")


def write_imported_drawings(spark: SparkSession, folder: str, planos: DataFrame, piezas: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the drawing table with the folder's drawings in place of earlier ones, and the files set aside with the reason."""
    files = read_drawing_files(spark, folder)
    found = imported_drawings(files, piezas)
    aside = (files.where("part_id is null").select("archivo", F.lit("nombre").alias("motivo"))
             .union(found.where("not cargada").select("archivo", F.lit("pieza"))))
    return {"planos": write_part_drawings(planos, found.where("cargada"), f"{out_dir}/planos"),
            "apartados": save_snapshot(aside, f"{out_dir}/apartados")}


def reprice(asignaturas: DataFrame) -> DataFrame:
    return asignaturas.withColumn("precio", labels.price_by_credits("creditos"))


def reprice_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    s = load(spark, data_dir, "asignaturas")
    return s.select("id", "creditos", F.col("precio").alias("precio_anterior"),
                    labels.price_by_credits("creditos").alias("precio"))


def write_repriced_subjects(spark: SparkSession, data_dir: str, out_path: str) -> str:
    return save_snapshot(reprice(load(spark, data_dir, "asignaturas")), out_path)


def extend_subjects(asignaturas: DataFrame) -> DataFrame:
    """Add price 150.00, seat limit 30, translations '{}' and a null classroom where
    the columns are missing; existing columns keep their values."""
    return add_columns(asignaturas, SUBJECT_DEFAULTS)


def extend_students(alumnos: DataFrame) -> DataFrame:
    """Add balance 1000.00 and a null point where the columns are missing."""
    return add_columns(alumnos, STUDENT_DEFAULTS)


def write_extended_students(alumnos: DataFrame, out_path: str) -> str:
    return save_snapshot(extend_students(alumnos), out_path)


def cancellations(matriculas: DataFrame, asignaturas: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per requested enrolment id (column ``matricula_id``): found or not,
    the student, and the refund at the subject's current price (the price paid at
    enrolment plays no part)."""
    m = matriculas.select(F.col("id").alias("_mid"), "alumno_id", "asignatura_id")
    s = asignaturas.select(F.col("id").alias("_sid"), "precio")
    j = ids.join(m, ids["matricula_id"] == m["_mid"], "left").join(s, F.col("asignatura_id") == F.col("_sid"), "left")
    found = F.col("_mid").isNotNull() & F.col("_sid").isNotNull()
    return j.select("matricula_id", found.alias("encontrada"), F.when(found, F.col("alumno_id")).alias("alumno_id"),
                    F.when(found, F.col("precio")).alias("reembolso"))


def write_cancellations(matriculas: DataFrame, alumnos: DataFrame, asignaturas: DataFrame, ids: DataFrame,
                        out_dir: str) -> dict[str, str]:
    """Delete found enrolments, add each student's refunds to the balance, and
    report ids that were not found as errors (they change nothing). An id listed
    more than once is cancelled and refunded once."""
    decided = cancellations(matriculas, asignaturas, ids.select("matricula_id").distinct()).cache()
    found = decided.filter("encontrada")
    remaining = matriculas.join(found.select(F.col("matricula_id").alias("id")), "id", "left_anti")
    refunds = found.groupBy("alumno_id").agg(F.sum("reembolso").alias("_r"))
    balances = (alumnos.join(refunds, alumnos["id"] == refunds["alumno_id"], "left")
                .withColumn("saldo", (F.col("saldo") + F.coalesce(F.col("_r"), F.lit(0))).cast("decimal(10,2)"))
                .select(*alumnos.columns))
    return {"matriculas": save_snapshot(remaining, f"{out_dir}/matriculas"),
            "alumnos": save_snapshot(balances, f"{out_dir}/alumnos"),
            "errores": save_snapshot(decided.filter(~F.col("encontrada")).select("matricula_id"), f"{out_dir}/errores")}


REPRICE_SUBJECTS_SQL = """
SELECT id, creditos, precio AS precio_anterior,
       CAST(CASE creditos WHEN 3 THEN 120 WHEN 4 THEN 160 WHEN 6 THEN 240 ELSE 150 END AS DECIMAL(8,2)) AS precio
FROM asignaturas
"""
