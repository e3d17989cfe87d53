"""Filtered, sorted and paged lists, with the total and the page count.

A page is a top-k (offset + limit) over a total order; enrichment that only the
shown rows need (child counts, names) is joined after the page is cut, against
the page's few keys, so no full per-parent aggregation runs for 20 rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claustro.functions import labels
from claustro.functions.text import any_contains_ci, full_name
from claustro.operators.counts import with_child_count_of_page
from claustro.operators.paging import keyset_page, page, with_page_totals
from claustro.sources.tables import load

AUDITED_TABLES = ("alumnos", "asignaturas", "profesores")


def _d(s: str):
    return F.lit(s).cast("date")


def _and(*preds):
    out = F.lit(True)
    for p in preds:
        if p is not None:
            out = out & p
    return out


def student_list_page(spark: SparkSession, data_dir: str, q: str = "ar", fecha_desde: str | None = "1990-01-01",
                      saldo_min: str | None = "500", saldo_max: str | None = "1500", page_no: int = 3,
                      per_page: int = labels.PAGE_SIZE) -> DataFrame:
    a = load(spark, data_dir, "alumnos").select("id", "nombre", "apellido", "email", "numero_expediente", "saldo",
                                                 "fecha_nacimiento")
    matches = a.filter(_and(
        any_contains_ci(["nombre", "apellido", "email", "numero_expediente"], q),
        (F.col("fecha_nacimiento") >= _d(fecha_desde)) if fecha_desde else None,
        (F.col("saldo") >= F.lit(saldo_min).cast("decimal(12,2)")) if saldo_min is not None else None,
        (F.col("saldo") <= F.lit(saldo_max).cast("decimal(12,2)")) if saldo_max is not None else None,
    )).drop("fecha_nacimiento")
    shown = page(matches, [F.col("apellido"), F.col("nombre"), F.col("id")], page_no, per_page)
    counted = with_child_count_of_page(shown, load(spark, data_dir, "matriculas").select("alumno_id"), "alumno_id", "num_matriculas")
    return with_page_totals(counted, matches, per_page)


STUDENT_LIST_PAGE_SQL = """
WITH f AS (
  SELECT id, nombre, apellido, email, numero_expediente, saldo FROM alumnos
  WHERE (contains(lower(nombre), 'ar') OR contains(lower(apellido), 'ar') OR contains(lower(email), 'ar')
         OR contains(lower(numero_expediente), 'ar'))
    AND fecha_nacimiento >= DATE '1990-01-01' AND saldo BETWEEN 500 AND 1500
), p AS (SELECT * FROM f ORDER BY apellido, nombre, id LIMIT 20 OFFSET 40)
SELECT p.*, (SELECT count(*) FROM matriculas m WHERE m.alumno_id = p.id) AS num_matriculas,
       (SELECT count(*) FROM f) AS total, greatest(1, CAST(ceil((SELECT count(*) FROM f) / 20) AS BIGINT)) AS total_pages
FROM p
"""


def professor_list_page(spark: SparkSession, data_dir: str, q: str = "a", departamento: str | None = "ingenier",
                        fecha_desde: str | None = "2000-01-01", page_no: int = 1,
                        per_page: int = labels.PAGE_SIZE) -> DataFrame:
    p = load(spark, data_dir, "profesores")
    matches = p.filter(_and(
        any_contains_ci(["nombre", "apellido", "email"], q),
        any_contains_ci(["departamento"], departamento) if departamento else None,
        (F.col("fecha_contratacion") >= _d(fecha_desde)) if fecha_desde else None,
    ))
    shown = page(matches, [F.col("apellido"), F.col("nombre"), F.col("id")], page_no, per_page)
    counted = with_child_count_of_page(shown, load(spark, data_dir, "asignaturas").select("profesor_id"), "profesor_id",
                                       "num_asignaturas")
    return with_page_totals(counted, matches, per_page)


PROFESSOR_LIST_PAGE_SQL = """
WITH f AS (
  SELECT * FROM profesores
  WHERE (contains(lower(nombre), 'a') OR contains(lower(apellido), 'a') OR contains(lower(email), 'a'))
    AND contains(lower(departamento), 'ingenier') AND fecha_contratacion >= DATE '2000-01-01'
), p AS (SELECT * FROM f ORDER BY apellido, nombre, id LIMIT 20 OFFSET 0)
SELECT p.*, (SELECT count(*) FROM asignaturas s WHERE s.profesor_id = p.id) AS num_asignaturas,
       (SELECT count(*) FROM f) AS total, greatest(1, CAST(ceil((SELECT count(*) FROM f) / 20) AS BIGINT)) AS total_pages
FROM p
"""


def subject_list_page(spark: SparkSession, data_dir: str, q: str = "datos", precio_max: str | None = "200",
                      page_no: int = 2, per_page: int = labels.PAGE_SIZE) -> DataFrame:
    s = load(spark, data_dir, "asignaturas").select("id", "nombre", "codigo", "creditos", "precio", "limite_alumnos",
                                                     "profesor_id")
    matches = s.filter(_and(
        any_contains_ci(["nombre", "codigo"], q),
        (F.col("precio") <= F.lit(precio_max).cast("decimal(10,2)")) if precio_max is not None else None,
    ))
    shown = page(matches, [F.col("nombre"), F.col("id")], page_no, per_page).alias("s")
    prof = load(spark, data_dir, "profesores").alias("p")
    named = shown.join(prof, F.col("s.profesor_id") == F.col("p.id"), "left").select(
        "s.id", "s.nombre", "s.codigo", "s.creditos", "s.precio", "s.limite_alumnos",
        full_name(F.col("p.nombre"), F.col("p.apellido")).alias("profesor"))
    counted = with_child_count_of_page(named, load(spark, data_dir, "matriculas").select("asignatura_id"), "asignatura_id",
                                       "num_alumnos")
    seats = (counted.withColumn("libres", labels.free_seats("limite_alumnos", "num_alumnos"))
             .withColumn("estado", labels.seat_badge("libres")))
    return with_page_totals(seats, matches, per_page)


SUBJECT_LIST_PAGE_SQL = """
WITH f AS (
  SELECT * FROM asignaturas
  WHERE (contains(lower(nombre), 'datos') OR contains(lower(codigo), 'datos')) AND precio <= 200
), p AS (SELECT * FROM f ORDER BY nombre, id LIMIT 20 OFFSET 20),
c AS (
  SELECT p.id, p.nombre, p.codigo, p.creditos, p.precio, p.limite_alumnos, pr.nombre || ' ' || pr.apellido AS profesor,
         (SELECT count(*) FROM matriculas m WHERE m.asignatura_id = p.id) AS num_alumnos
  FROM p LEFT JOIN profesores pr ON pr.id = p.profesor_id
)
SELECT *, CASE WHEN libres > 3 THEN 'ok' WHEN libres >= 1 THEN 'pocas' ELSE 'completa' END AS estado,
       (SELECT count(*) FROM f) AS total, greatest(1, CAST(ceil((SELECT count(*) FROM f) / 20) AS BIGINT)) AS total_pages
FROM (SELECT *, CASE WHEN limite_alumnos IS NULL OR limite_alumnos = 0 THEN NULL ELSE limite_alumnos - num_alumnos END AS libres FROM c) t
"""


def enrolment_list_page(spark: SparkSession, data_dir: str, q: str = "prog", fecha_desde: str | None = "2024-01-01",
                        fecha_hasta: str | None = "2024-12-31", cal_min: str | None = "5.00", cal_max: str | None = None,
                        page_no: int = 2, per_page: int = labels.PAGE_SIZE) -> DataFrame:
    m = load(spark, data_dir, "matriculas").filter(_and(
        (F.col("fecha_matricula") >= _d(fecha_desde)) if fecha_desde else None,
        (F.col("fecha_matricula") <= _d(fecha_hasta)) if fecha_hasta else None,
        (F.col("calificacion") >= F.lit(cal_min).cast("decimal(6,2)")) if cal_min is not None else None,
        (F.col("calificacion") <= F.lit(cal_max).cast("decimal(6,2)")) if cal_max is not None else None,
    )).alias("m")
    a = load(spark, data_dir, "alumnos").alias("a")
    s = load(spark, data_dir, "asignaturas").alias("s")
    rows = (m.join(a, F.col("m.alumno_id") == F.col("a.id")).join(s, F.col("m.asignatura_id") == F.col("s.id"))
            .filter(any_contains_ci([F.col("a.nombre"), F.col("a.apellido"), F.col("s.nombre"), F.col("s.codigo")], q))
            .select(F.col("m.id").alias("id"), F.col("m.fecha_matricula").alias("fecha_matricula"),
                    F.col("m.calificacion").alias("calificacion"),
                    full_name(F.col("a.nombre"), F.col("a.apellido")).alias("alumno"),
                    F.col("a.numero_expediente").alias("numero_expediente"), F.col("s.nombre").alias("asignatura"),
                    F.col("s.codigo").alias("codigo"), F.col("s.precio").alias("precio"),
                    labels.grade_status(F.col("m.calificacion")).alias("estado")))
    shown = page(rows, [F.col("fecha_matricula").desc(), F.col("id")], page_no, per_page)
    return with_page_totals(shown, rows, per_page)


ENROLMENT_LIST_PAGE_SQL = """
WITH f AS (
  SELECT m.id, m.fecha_matricula, m.calificacion, a.nombre || ' ' || a.apellido AS alumno, a.numero_expediente,
         s.nombre AS asignatura, s.codigo, s.precio,
         CASE WHEN m.calificacion IS NULL THEN 'Pendiente' WHEN m.calificacion >= 5 THEN 'Aprobado' ELSE 'Suspendido' END AS estado
  FROM matriculas m JOIN alumnos a ON m.alumno_id = a.id JOIN asignaturas s ON m.asignatura_id = s.id
  WHERE (contains(lower(a.nombre), 'prog') OR contains(lower(a.apellido), 'prog') OR contains(lower(s.nombre), 'prog')
         OR contains(lower(s.codigo), 'prog'))
    AND m.fecha_matricula BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND m.calificacion >= 5.00
)
SELECT *, (SELECT count(*) FROM f) AS total, greatest(1, CAST(ceil((SELECT count(*) FROM f) / 20) AS BIGINT)) AS total_pages
FROM (SELECT * FROM f ORDER BY fecha_matricula DESC, id LIMIT 20 OFFSET 20) p
"""


def academic_view_page(spark: SparkSession, data_dir: str, q: str = "lo", fecha_desde: str | None = "2023-09-01",
                       cal_min: str | None = "7.00", cal_max: str | None = "9.50", page_no: int = 4,
                       per_page: int = labels.PAGE_SIZE) -> DataFrame:
    m = load(spark, data_dir, "matriculas").filter(_and(
        (F.col("fecha_matricula") >= _d(fecha_desde)) if fecha_desde else None,
        (F.col("calificacion") >= F.lit(cal_min).cast("decimal(6,2)")) if cal_min is not None else None,
        (F.col("calificacion") <= F.lit(cal_max).cast("decimal(6,2)")) if cal_max is not None else None,
    )).alias("m")
    a = load(spark, data_dir, "alumnos").alias("a")
    s = load(spark, data_dir, "asignaturas").alias("s")
    p = load(spark, data_dir, "profesores").alias("p")
    rows = (m.join(a, F.col("m.alumno_id") == F.col("a.id"))
            .join(s, F.col("m.asignatura_id") == F.col("s.id"))
            .join(p, F.col("s.profesor_id") == F.col("p.id"), "left")
            .select(F.col("m.id").alias("matricula_id"),
                    full_name(F.col("a.nombre"), F.col("a.apellido")).alias("nombre_alumno"),
                    F.col("a.numero_expediente").alias("numero_expediente"),
                    full_name(F.col("p.nombre"), F.col("p.apellido")).alias("nombre_profesor"),
                    F.col("p.departamento").alias("departamento"), F.col("s.nombre").alias("nombre_asignatura"),
                    F.col("s.codigo").alias("codigo"), F.col("s.creditos").alias("creditos"),
                    F.col("m.calificacion").alias("calificacion"), F.col("m.fecha_matricula").alias("fecha_matricula"),
                    F.col("a.apellido").alias("_ap_alumno"), F.col("p.apellido").alias("_ap_prof"))
            .filter(any_contains_ci(["nombre_alumno", "nombre_profesor", "nombre_asignatura"], q)))
    order = [F.col("_ap_alumno"), F.col("_ap_prof").asc_nulls_last(), F.col("nombre_asignatura"), F.col("matricula_id")]
    shown = page(rows, order, page_no, per_page).drop("_ap_alumno", "_ap_prof")
    return with_page_totals(shown, rows, per_page)


ACADEMIC_VIEW_PAGE_SQL = """
WITH f AS (
  SELECT m.id AS matricula_id, a.nombre || ' ' || a.apellido AS nombre_alumno, a.numero_expediente,
         p.nombre || ' ' || p.apellido AS nombre_profesor, p.departamento, s.nombre AS nombre_asignatura, s.codigo,
         s.creditos, m.calificacion, m.fecha_matricula, a.apellido AS ap_a, p.apellido AS ap_p
  FROM matriculas m JOIN alumnos a ON m.alumno_id = a.id JOIN asignaturas s ON m.asignatura_id = s.id
  LEFT JOIN profesores p ON s.profesor_id = p.id
  WHERE m.fecha_matricula >= DATE '2023-09-01' AND m.calificacion BETWEEN 7.00 AND 9.50
    AND (coalesce(contains(lower(a.nombre || ' ' || a.apellido), 'lo'), false)
         OR coalesce(contains(lower(p.nombre || ' ' || p.apellido), 'lo'), false)
         OR coalesce(contains(lower(s.nombre), 'lo'), false))
)
SELECT matricula_id, nombre_alumno, numero_expediente, nombre_profesor, departamento, nombre_asignatura, codigo, creditos,
       calificacion, fecha_matricula, (SELECT count(*) FROM f) AS total,
       greatest(1, CAST(ceil((SELECT count(*) FROM f) / 20) AS BIGINT)) AS total_pages
FROM (SELECT * FROM f ORDER BY ap_a, ap_p NULLS LAST, nombre_asignatura, matricula_id LIMIT 20 OFFSET 60) p
"""


def enrolment_keyset_page(spark: SparkSession, data_dir: str, after_fecha: str = "2022-10-15", after_id: int = 0,
                          n: int = labels.PAGE_SIZE) -> DataFrame:
    """Enrolments after a (fecha desc, id asc) key: the date predicate prunes row groups."""
    m = load(spark, data_dir, "matriculas")
    d = _d(after_fecha)
    after = (F.col("fecha_matricula") < d) | ((F.col("fecha_matricula") == d) & (F.col("id") > after_id))
    out = keyset_page(m, after, [F.col("fecha_matricula").desc(), F.col("id")], n, position="posicion")
    return out.select("id", "alumno_id", "asignatura_id", "fecha_matricula", "calificacion",
                      F.col("posicion").cast("int").alias("posicion"))


ENROLMENT_KEYSET_PAGE_SQL = """
SELECT id, alumno_id, asignatura_id, fecha_matricula, calificacion,
       CAST(row_number() OVER (ORDER BY fecha_matricula DESC, id) AS INTEGER) AS posicion
FROM (SELECT * FROM matriculas
      WHERE fecha_matricula < DATE '2022-10-15' OR (fecha_matricula = DATE '2022-10-15' AND id > 0)
      ORDER BY fecha_matricula DESC, id LIMIT 20) t
"""


def audit_log_search(spark: SparkSession, data_dir: str, tabla: str = "alumnos", operacion: str | None = "UPDATE",
                     desde: str | None = "2025-03-01", hasta: str | None = "2025-03-31", page_no: int = 2,
                     per_page: int = labels.PAGE_SIZE) -> DataFrame:
    """One page of a table's audit log, newest first. The day range includes
    the whole of the `hasta` day (instants before the next midnight)."""
    if tabla not in AUDITED_TABLES:
        raise ValueError(f"table {tabla!r} is not audited; expected one of {AUDITED_TABLES}")
    log = load(spark, data_dir, "auditoria")
    ts = F.col("fecha_hora")
    matches = log.filter(_and(
        F.col("tabla") == tabla,
        (F.col("operacion") == operacion) if operacion else None,
        ts.isNotNull(),
        (ts >= F.to_timestamp_ntz(F.lit(desde))) if desde else None,
        (ts < F.to_timestamp_ntz(F.date_add(_d(hasta), 1).cast("string"))) if hasta else None,
    )).select("id", "operacion", "registro_id", "datos_anteriores", "datos_nuevos", "fecha_hora")
    shown = page(matches, [ts.desc(), F.col("id").desc()], page_no, per_page)
    return with_page_totals(shown, matches, per_page)


AUDIT_LOG_SEARCH_SQL = """
WITH f AS (
  SELECT id, operacion, registro_id, datos_anteriores, datos_nuevos, fecha_hora FROM auditoria
  WHERE tabla = 'alumnos' AND operacion = 'UPDATE' AND fecha_hora IS NOT NULL
    AND fecha_hora >= TIMESTAMP '2025-03-01 00:00:00' AND fecha_hora < TIMESTAMP '2025-04-01 00:00:00'
)
SELECT *, (SELECT count(*) FROM f) AS total, greatest(1, CAST(ceil((SELECT count(*) FROM f) / 20) AS BIGINT)) AS total_pages
FROM (SELECT * FROM f ORDER BY fecha_hora DESC, id DESC LIMIT 20 OFFSET 20) p
"""


def audit_activity_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit rows per audited table, month of the change ('YYYY-MM', null when the
    instant is unknown) and operation, for the audit overview."""
    log = load(spark, data_dir, "auditoria")
    return (log.groupBy("tabla", F.date_format("fecha_hora", "yyyy-MM").alias("mes"), "operacion")
            .agg(F.count(F.lit(1)).alias("filas")))


AUDIT_ACTIVITY_BY_MONTH_SQL = """
SELECT tabla, strftime(fecha_hora, '%Y-%m') AS mes, operacion, count(*) AS filas
FROM auditoria GROUP BY 1, 2, 3
"""
