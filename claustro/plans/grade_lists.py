"""Professors' grade lists, entered into the enrolments.

A list names the student by record number and the subject by code, as they stand on paper:
(seq, numero_expediente, codigo, nota). Lists may correct earlier ones, so the order of entries (seq) counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claustro.sources.tables import save_snapshot

NAMES = ["numero_expediente", "codigo"]


def named_enrolments(names: DataFrame, alumnos: DataFrame, asignaturas: DataFrame, matriculas: DataFrame) -> DataFrame:
    """For record numbers and codes the enrolment they mean: the latest by date, then by id, where there are several.

    The names are turned into ids first, so only enrolments of listed pairs are compared."""
    students = alumnos.select(F.col("id").alias("alumno_id"), "numero_expediente")
    subjects = asignaturas.select(F.col("id").alias("asignatura_id"), "codigo")
    pairs = names.select(*NAMES).distinct().join(subjects, "codigo").join(students, "numero_expediente")
    latest = F.max(F.struct("fecha_matricula", "id", "calificacion"))
    return (matriculas.join(pairs, ["alumno_id", "asignatura_id"]).groupBy(*NAMES).agg(latest.alias("m"))
            .select(*NAMES, F.col("m.id").alias("_id"), F.col("m.calificacion").alias("_grade")))


def posted_grades(entries: DataFrame, alumnos: DataFrame, asignaturas: DataFrame, matriculas: DataFrame) -> DataFrame:
    """Every entry with the enrolment whose grade it sets and the grade before, or why it sets none.

    'nota': no grade from 0 to 10; 'sin_matricula': no such enrolment; 'sustituida': a later entry with a
    good grade means the same enrolment."""
    entries = entries.select("seq", *NAMES, F.col("nota").cast("decimal(4,2)").alias("nota"))
    good = F.coalesce(F.col("nota").between(0, 10), F.lit(False))
    last = entries.where(good).groupBy(*NAMES).agg(F.max("seq").alias("_last"))
    enrolments = named_enrolments(last, alumnos, asignaturas, matriculas).join(last, NAMES)
    reason = (F.when(~good, "nota").when(F.col("_id").isNull(), "sin_matricula").when(F.col("seq") < F.col("_last"), "sustituida"))
    return (entries.join(enrolments, NAMES, "left").withColumn("motivo", reason)
            .select("seq", *NAMES, "nota", "motivo", F.when(F.col("motivo").isNull(), F.col("_id")).alias("matricula_id"),
                    F.when(F.col("motivo").isNull(), F.col("_grade")).alias("calificacion_anterior")))


def write_posted_grades(entries: DataFrame, alumnos: DataFrame, asignaturas: DataFrame, matriculas: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the enrolments with the new grades, and the refused entries with their reason. The same list entered again gives the same enrolments."""
    report = posted_grades(entries, alumnos, asignaturas, matriculas)
    new = report.where("motivo is null").select(F.col("matricula_id").alias("id"), "nota")
    graded = matriculas.join(new, "id", "left").withColumn("calificacion", F.coalesce("nota", "calificacion")).select(*matriculas.columns)
    return {"matriculas": save_snapshot(graded, f"{out_dir}/matriculas"),
            "rechazadas": save_snapshot(report.where("motivo is not null").select("seq", *NAMES, "nota", "motivo"), f"{out_dir}/rechazadas")}
