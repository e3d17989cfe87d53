"""Grade statistics: quarterly pivot, roll-ups, grouping sets, monthly means and
the top subjects per month.

Graded enrolments are first reduced to (month, key) partial sums with map-side
combining, so the hot subject costs one partial row per task; names are joined
after that reduction and the grouping-set expansion runs on the reduced rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claustro.functions import labels
from claustro.functions.text import full_name
from claustro.sources.tables import load

TOTAL = "decimal(20,2)"


def _graded(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "matriculas").filter(F.col("calificacion").isNotNull())


def _row_kind(g_outer: str, g_inner: str):
    return (F.when(F.col(g_outer) == 1, F.lit("TOTAL GLOBAL"))
            .when(F.col(g_inner) == 1, F.lit("Subtotal mes"))
            .otherwise(F.lit("detalle")))


def quarterly_grade_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per student id: sum of grades in calendar quarters 1..4 (all years)."""
    m = _graded(spark, data_dir)
    q = F.quarter("fecha_matricula")
    sums = m.groupBy("alumno_id").agg(*[F.sum(F.when(q == k, F.col("calificacion"))).cast(TOTAL).alias(f"t{k}")
                                        for k in range(1, 5)])
    a = load(spark, data_dir, "alumnos").select(F.col("id"), full_name("nombre", "apellido").alias("alumno"))
    return sums.join(a, sums["alumno_id"] == a["id"]).select("alumno_id", "alumno", "t1", "t2", "t3", "t4")


QUARTERLY_GRADE_TOTALS_SQL = """
SELECT m.alumno_id, a.nombre || ' ' || a.apellido AS alumno,
       CAST(sum(calificacion) FILTER (WHERE quarter(fecha_matricula) = 1) AS DECIMAL(20,2)) AS t1,
       CAST(sum(calificacion) FILTER (WHERE quarter(fecha_matricula) = 2) AS DECIMAL(20,2)) AS t2,
       CAST(sum(calificacion) FILTER (WHERE quarter(fecha_matricula) = 3) AS DECIMAL(20,2)) AS t3,
       CAST(sum(calificacion) FILTER (WHERE quarter(fecha_matricula) = 4) AS DECIMAL(20,2)) AS t4
FROM matriculas m JOIN alumnos a ON a.id = m.alumno_id
WHERE m.calificacion IS NOT NULL
GROUP BY m.alumno_id, a.nombre, a.apellido
"""


def monthly_student_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROLLUP(month, student name) of grade totals; namesakes merge by name."""
    m = _graded(spark, data_dir)
    partial = (m.groupBy(labels.month_label("fecha_matricula").alias("mes"), "alumno_id")
               .agg(F.sum("calificacion").alias("s")))
    a = load(spark, data_dir, "alumnos").select("id", full_name("nombre", "apellido").alias("alumno"))
    named = partial.join(a, partial["alumno_id"] == a["id"])
    out = (named.rollup("mes", "alumno")
           .agg(F.sum("s").cast(TOTAL).alias("total"),
                F.grouping("mes").cast("int").alias("g_mes"), F.grouping("alumno").cast("int").alias("g_alumno")))
    return out.withColumn("tipo", _row_kind("g_mes", "g_alumno"))


MONTHLY_STUDENT_ROLLUP_SQL = """
SELECT mes, alumno, CAST(sum(calificacion) AS DECIMAL(20,2)) AS total,
       CAST(grouping(mes) AS INTEGER) AS g_mes, CAST(grouping(alumno) AS INTEGER) AS g_alumno,
       CASE WHEN grouping(mes) = 1 THEN 'TOTAL GLOBAL' WHEN grouping(alumno) = 1 THEN 'Subtotal mes' ELSE 'detalle' END AS tipo
FROM (SELECT strftime(m.fecha_matricula, '%Y-%m') AS mes, a.nombre || ' ' || a.apellido AS alumno, m.calificacion
      FROM matriculas m JOIN alumnos a ON a.id = m.alumno_id WHERE m.calificacion IS NOT NULL) t
GROUP BY ROLLUP (mes, alumno)
"""


def _month_subject_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """(mes, subject name) partial sums: reduce by subject id, then name the rows."""
    m = _graded(spark, data_dir)
    partial = (m.groupBy(labels.month_label("fecha_matricula").alias("mes"), "asignatura_id")
               .agg(F.sum("calificacion").alias("s"), F.count(F.lit(1)).alias("n")))
    s = load(spark, data_dir, "asignaturas").select("id", F.col("nombre").alias("asignatura"))
    return partial.join(s, partial["asignatura_id"] == s["id"]).select("mes", "asignatura", "s", "n")


def monthly_subject_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    named = _month_subject_partials(spark, data_dir)
    out = (named.groupingSets([["mes", "asignatura"], ["mes"], []], "mes", "asignatura")
           .agg(F.sum("s").cast(TOTAL).alias("total"),
                F.grouping("mes").cast("int").alias("g_mes"), F.grouping("asignatura").cast("int").alias("g_asig")))
    return out.withColumn("tipo", _row_kind("g_mes", "g_asig"))


MONTHLY_SUBJECT_GROUPING_SETS_SQL = """
SELECT mes, asignatura, CAST(sum(calificacion) AS DECIMAL(20,2)) AS total,
       CAST(grouping(mes) AS INTEGER) AS g_mes, CAST(grouping(asignatura) AS INTEGER) AS g_asig,
       CASE WHEN grouping(mes) = 1 THEN 'TOTAL GLOBAL' WHEN grouping(asignatura) = 1 THEN 'Subtotal mes' ELSE 'detalle' END AS tipo
FROM (SELECT strftime(m.fecha_matricula, '%Y-%m') AS mes, s.nombre AS asignatura, m.calificacion
      FROM matriculas m JOIN asignaturas s ON s.id = m.asignatura_id WHERE m.calificacion IS NOT NULL) t
GROUP BY GROUPING SETS ((mes, asignatura), (mes), ())
"""


def monthly_subject_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean grade per (month, subject name), one half-up rounding of the exact quotient."""
    named = _month_subject_partials(spark, data_dir)
    g = named.groupBy("mes", "asignatura").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
    return g.select("mes", "asignatura", labels.round_half_up_ratio(F.col("s") * 100, F.col("n")).alias("media"),
                    F.col("n").cast("bigint").alias("n"))


MONTHLY_SUBJECT_MEAN_SQL = """
SELECT mes, asignatura,
       CAST((2 * CAST(sum(calificacion) * 100 AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(20,0)) / 100 AS media,
       count(*) AS n
FROM (SELECT strftime(m.fecha_matricula, '%Y-%m') AS mes, s.nombre AS asignatura, m.calificacion
      FROM matriculas m JOIN asignaturas s ON s.id = m.asignatura_id WHERE m.calificacion IS NOT NULL) t
GROUP BY mes, asignatura
"""


def top3_subjects_per_month(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Top n subject names by rounded mean within each month (per-month window
    over at most one row per subject name, with a group limit)."""
    means = monthly_subject_mean(spark, data_dir)
    w = Window.partitionBy("mes").orderBy(F.col("media").desc(), F.col("asignatura"))
    return (means.withColumn("puesto", F.row_number().over(w)).filter(F.col("puesto") <= n)
            .select("mes", F.col("puesto").cast("int").alias("puesto"), "asignatura", "media"))


TOP3_SUBJECTS_PER_MONTH_SQL = """
SELECT mes, puesto, asignatura, media FROM (
  SELECT mes, asignatura, media, CAST(row_number() OVER (PARTITION BY mes ORDER BY media DESC, asignatura) AS INTEGER) AS puesto
  FROM (""" + MONTHLY_SUBJECT_MEAN_SQL + """) mm
) t WHERE puesto <= 3
"""


def subject_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subject with graded enrolments: graded and passed counts and the pass
    percentage, rounded half-up to two decimals from the exact ratio."""
    m = _graded(spark, data_dir)
    counts = (m.groupBy("asignatura_id")
              .agg(F.count(F.lit(1)).alias("calificadas"),
                   F.count(F.when(F.col("calificacion") >= labels.PASS_MARK, F.lit(1))).alias("aprobadas")))
    s = load(spark, data_dir, "asignaturas").select("id", "codigo", "nombre")
    return counts.join(s, counts["asignatura_id"] == s["id"]).select(
        "asignatura_id", "codigo", "nombre", F.col("calificadas").cast("bigint"), F.col("aprobadas").cast("bigint"),
        labels.round_half_up_ratio(F.col("aprobadas") * 10000, F.col("calificadas")).alias("porcentaje_aprobados"))


SUBJECT_PASS_RATES_SQL = """
SELECT m.asignatura_id, s.codigo, s.nombre, count(*) AS calificadas,
       count(*) FILTER (WHERE m.calificacion >= 5) AS aprobadas,
       CAST((2 * CAST(count(*) FILTER (WHERE m.calificacion >= 5) AS HUGEINT) * 10000 + count(*)) // (2 * count(*)) AS DECIMAL(20,0)) / 100
         AS porcentaje_aprobados
FROM matriculas m JOIN asignaturas s ON s.id = m.asignatura_id
WHERE m.calificacion IS NOT NULL
GROUP BY m.asignatura_id, s.codigo, s.nombre
"""


def subject_fill_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subject and month with enrolments: enrolments of the month, enrolments
    to date, the seat limit and the share of the limit taken to date (percent,
    half-up to two decimals; null without a positive limit). Counts are reduced
    per (subject, month) first; the running total runs over at most one row per
    month of a subject."""
    m = load(spark, data_dir, "matriculas").filter(F.col("asignatura_id").isNotNull())
    monthly = (m.groupBy("asignatura_id", labels.month_label("fecha_matricula").alias("mes"))
               .agg(F.count(F.lit(1)).alias("matriculas_mes")))
    w = Window.partitionBy("asignatura_id").orderBy("mes").rowsBetween(Window.unboundedPreceding, 0)
    s = load(spark, data_dir, "asignaturas").select(F.col("id").alias("_sid"), "limite_alumnos")
    out = (monthly.withColumn("matriculas_acumuladas", F.sum("matriculas_mes").over(w))
           .join(s, F.col("asignatura_id") == F.col("_sid")))
    lim = F.col("limite_alumnos")
    share = F.when(lim > 0, labels.round_half_up_ratio(F.col("matriculas_acumuladas") * 10000, lim, "decimal(24,2)"))
    return out.select("asignatura_id", "mes", F.col("matriculas_mes").cast("bigint"),
                      F.col("matriculas_acumuladas").cast("bigint"), "limite_alumnos", share.alias("ocupacion_pct"))


SUBJECT_FILL_BY_MONTH_SQL = """
SELECT t.asignatura_id, t.mes, t.matriculas_mes, t.matriculas_acumuladas, s.limite_alumnos,
       CASE WHEN s.limite_alumnos > 0 THEN
         CAST((2 * CAST(t.matriculas_acumuladas AS HUGEINT) * 10000 + s.limite_alumnos) // (2 * CAST(s.limite_alumnos AS HUGEINT)) AS DECIMAL(20,0)) / 100
       END AS ocupacion_pct
FROM (
  SELECT asignatura_id, mes, n AS matriculas_mes,
         sum(n) OVER (PARTITION BY asignatura_id ORDER BY mes ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS matriculas_acumuladas
  FROM (SELECT asignatura_id, strftime(fecha_matricula, '%Y-%m') AS mes, count(*) AS n
        FROM matriculas WHERE asignatura_id IS NOT NULL GROUP BY 1, 2) x
) t JOIN asignaturas s ON s.id = t.asignatura_id
"""
