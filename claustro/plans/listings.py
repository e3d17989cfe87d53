"""Filtered listings over single tables and the enrolment star.

Each job reads its tables with declared schemas and applies built-in predicates,
so filters and column choices reach the Parquet scan."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claustro.functions import labels
from claustro.functions.text import contains_ci, full_name, starts_with_ci
from claustro.sources.tables import load


def students_by_surname_prefix(spark: SparkSession, data_dir: str, prefix: str = "tr") -> DataFrame:
    """Students whose surname, lower-cased as stored, starts with the prefix."""
    a = load(spark, data_dir, "alumnos")
    return a.filter(starts_with_ci("apellido", prefix)).select("id", "nombre", "apellido", "email")


STUDENTS_BY_SURNAME_PREFIX_SQL = """
SELECT id, nombre, apellido, email FROM alumnos WHERE starts_with(lower(apellido), 'tr')
"""


def subjects_by_code_prefix(spark: SparkSession, data_dir: str, prefix: str = "prg") -> DataFrame:
    s = load(spark, data_dir, "asignaturas")
    return s.filter(starts_with_ci("codigo", prefix)).select("id", "codigo", "nombre", "creditos")


SUBJECTS_BY_CODE_PREFIX_SQL = """
SELECT id, codigo, nombre, creditos FROM asignaturas WHERE starts_with(lower(codigo), 'prg')
"""


def professors_by_department_text(spark: SparkSession, data_dir: str, text: str = "informática") -> DataFrame:
    p = load(spark, data_dir, "profesores")
    return p.filter(contains_ci("departamento", text)).select("id", "nombre", "apellido", "departamento")


PROFESSORS_BY_DEPARTMENT_TEXT_SQL = """
SELECT id, nombre, apellido, departamento FROM profesores WHERE contains(lower(departamento), 'informática')
"""


def students_born_between(spark: SparkSession, data_dir: str, lo: str = "2000-01-01", hi: str = "2004-12-31") -> DataFrame:
    a = load(spark, data_dir, "alumnos")
    return (a.filter(F.col("fecha_nacimiento").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
            .select("id", "nombre", "apellido", "fecha_nacimiento"))


STUDENTS_BORN_BETWEEN_SQL = """
SELECT id, nombre, apellido, fecha_nacimiento FROM alumnos
WHERE fecha_nacimiento BETWEEN DATE '2000-01-01' AND DATE '2004-12-31'
"""


def students_balance_between(spark: SparkSession, data_dir: str, lo: str = "500.00", hi: str = "1500.00") -> DataFrame:
    a = load(spark, data_dir, "alumnos")
    return (a.filter(F.col("saldo").between(F.lit(lo).cast("decimal(10,2)"), F.lit(hi).cast("decimal(10,2)")))
            .select("id", "nombre", "apellido", "saldo"))


STUDENTS_BALANCE_BETWEEN_SQL = """
SELECT id, nombre, apellido, saldo FROM alumnos WHERE saldo BETWEEN 500.00 AND 1500.00
"""


def six_credit_subjects_over_200(spark: SparkSession, data_dir: str, credits: int = 6, min_price: str = "200.00") -> DataFrame:
    s = load(spark, data_dir, "asignaturas")
    return (s.filter((F.col("creditos") == credits) & (F.col("precio") > F.lit(min_price).cast("decimal(8,2)")))
            .select("id", "codigo", "nombre", "creditos", "precio"))


SIX_CREDIT_SUBJECTS_OVER_200_SQL = """
SELECT id, codigo, nombre, creditos, precio FROM asignaturas WHERE creditos = 6 AND precio > 200.00
"""


def professors_hired_recently(spark: SparkSession, data_dir: str, as_of: str = "2026-01-01", years: int = 5) -> DataFrame:
    """Hired on or after as_of minus `years` years; as_of is a parameter, never the clock."""
    p = load(spark, data_dir, "profesores")
    since = F.add_months(F.lit(as_of).cast("date"), -12 * years)
    return (p.filter(F.col("fecha_contratacion") >= since)
            .select("id", "nombre", "apellido", "departamento", "fecha_contratacion"))


PROFESSORS_HIRED_RECENTLY_SQL = """
SELECT id, nombre, apellido, departamento, fecha_contratacion FROM profesores
WHERE fecha_contratacion >= DATE '2021-01-01'
"""


def enrolments_by_pass_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    m = load(spark, data_dir, "matriculas")
    return (m.filter(F.col("calificacion").isNotNull())
            .select("id", "alumno_id", "asignatura_id", "calificacion",
                    (F.col("calificacion") >= labels.PASS_MARK).alias("aprobada")))


ENROLMENTS_BY_PASS_MARK_SQL = """
SELECT id, alumno_id, asignatura_id, calificacion, calificacion >= 5.00 AS aprobada
FROM matriculas WHERE calificacion IS NOT NULL
"""


def low_balance_students(spark: SparkSession, data_dir: str) -> DataFrame:
    a = load(spark, data_dir, "alumnos")
    return a.select("id", "saldo", labels.balance_low("saldo").alias("saldo_bajo"))


LOW_BALANCE_STUDENTS_SQL = """
SELECT id, saldo, NOT coalesce(saldo > 200.00, false) AS saldo_bajo FROM alumnos
"""


def student_full_names(spark: SparkSession, data_dir: str) -> DataFrame:
    a = load(spark, data_dir, "alumnos")
    p = load(spark, data_dir, "profesores")
    return (a.select(F.lit("alumno").alias("tipo"), "id", full_name("nombre", "apellido").alias("nombre_completo"))
            .unionByName(p.select(F.lit("profesor").alias("tipo"), "id",
                                  full_name("nombre", "apellido").alias("nombre_completo"))))


STUDENT_FULL_NAMES_SQL = """
SELECT 'alumno' AS tipo, id, nombre || ' ' || apellido AS nombre_completo FROM alumnos
UNION ALL
SELECT 'profesor' AS tipo, id, nombre || ' ' || apellido AS nombre_completo FROM profesores
"""


def distinct_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "profesores").select("departamento").distinct()


DISTINCT_DEPARTMENTS_SQL = "SELECT DISTINCT departamento FROM profesores"


def table_row_counts(spark: SparkSession, data_dir: str, tables=("profesores", "alumnos", "asignaturas", "matriculas")) -> DataFrame:
    """Row counts of the core tables (UNION ALL of per-table counts)."""
    parts = [load(spark, data_dir, t).select(F.lit(t).alias("tabla"), F.lit(1).alias("_one"))
             .groupBy("tabla").agg(F.count("_one").alias("filas")) for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_ROW_COUNTS_SQL = """
SELECT 'profesores' AS tabla, count(*) AS filas FROM profesores
UNION ALL SELECT 'alumnos', count(*) FROM alumnos
UNION ALL SELECT 'asignaturas', count(*) FROM asignaturas
UNION ALL SELECT 'matriculas', count(*) FROM matriculas
"""


def students_by_requested_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student rows for the distinct student ids named by enrolment requests
    (semi-join: unknown ids give nothing, repeats give one row)."""
    a = load(spark, data_dir, "alumnos")
    ids = load(spark, data_dir, "solicitudes").select(F.col("alumno_id").alias("id")).filter(F.col("id").isNotNull())
    return a.join(ids, "id", "left_semi")


STUDENTS_BY_REQUESTED_IDS_SQL = """
SELECT * FROM alumnos WHERE id IN (SELECT alumno_id FROM solicitudes WHERE alumno_id IS NOT NULL)
"""


def _star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolments inner-joined to their student and subject."""
    m = load(spark, data_dir, "matriculas").alias("m")
    a = load(spark, data_dir, "alumnos").alias("a")
    s = load(spark, data_dir, "asignaturas").alias("s")
    return (m.join(a, F.col("m.alumno_id") == F.col("a.id"))
            .join(s, F.col("m.asignatura_id") == F.col("s.id")))


def enrolments_in_date_range(spark: SparkSession, data_dir: str, lo: str = "2024-09-01", hi: str = "2024-10-31") -> DataFrame:
    star = _star(spark, data_dir)
    return (star.filter(F.col("m.fecha_matricula").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
            .select(F.col("m.id").alias("id"), F.col("m.fecha_matricula").alias("fecha_matricula"),
                    F.col("m.calificacion").alias("calificacion"),
                    full_name(F.col("a.nombre"), F.col("a.apellido")).alias("alumno"),
                    F.col("s.nombre").alias("asignatura")))


ENROLMENTS_IN_DATE_RANGE_SQL = """
SELECT m.id, m.fecha_matricula, m.calificacion, a.nombre || ' ' || a.apellido AS alumno, s.nombre AS asignatura
FROM matriculas m JOIN alumnos a ON m.alumno_id = a.id JOIN asignaturas s ON m.asignatura_id = s.id
WHERE m.fecha_matricula BETWEEN DATE '2024-09-01' AND DATE '2024-10-31'
"""


def passed_in_date_range_top20(spark: SparkSession, data_dir: str, lo: str = "2024-07-01", hi: str = "2024-12-31",
                               n: int = 20) -> DataFrame:
    """Best n passed enrolments in a date range (top-k: TakeOrderedAndProject)."""
    star = _star(spark, data_dir)
    order = [F.col("calificacion").desc(), F.col("id").asc()]
    top = (star.filter(F.col("m.fecha_matricula").between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))
                       & (F.col("m.calificacion") >= labels.PASS_MARK))
           .select(F.col("m.id").alias("id"), full_name(F.col("a.nombre"), F.col("a.apellido")).alias("alumno"),
                   F.col("s.nombre").alias("asignatura"), F.col("m.calificacion").alias("calificacion"),
                   F.col("m.fecha_matricula").alias("fecha_matricula"))
           .orderBy(*order).limit(n))
    # at most n rows reach this window
    return top.withColumn("puesto", F.row_number().over(Window.orderBy(*order)))


PASSED_IN_DATE_RANGE_TOP20_SQL = """
SELECT id, alumno, asignatura, calificacion, fecha_matricula,
       CAST(row_number() OVER (ORDER BY calificacion DESC, id) AS INTEGER) AS puesto
FROM (
  SELECT m.id, a.nombre || ' ' || a.apellido AS alumno, s.nombre AS asignatura, m.calificacion, m.fecha_matricula
  FROM matriculas m JOIN alumnos a ON m.alumno_id = a.id JOIN asignaturas s ON m.asignatura_id = s.id
  WHERE m.fecha_matricula BETWEEN DATE '2024-07-01' AND DATE '2024-12-31' AND m.calificacion >= 5.00
  ORDER BY m.calificacion DESC, m.id LIMIT 20
) t
"""
