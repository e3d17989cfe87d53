"""The denormalised academic view, detail expansions and per-parent counts.

Dimension tables (subjects, professors) are small catalogues; the joins are left
to the planner, which broadcasts them by measured size (AQE) and shuffles the
enrolment side otherwise. Child counts are pre-aggregated before joining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claustro.functions import labels
from claustro.functions.text import full_name
from claustro.operators.counts import with_child_count
from claustro.operators.paging import positions
from claustro.operators.scan import exclusive_prefix
from claustro.sources.tables import load, save_snapshot


def academic_view(matriculas: DataFrame, alumnos: DataFrame, asignaturas: DataFrame, profesores: DataFrame) -> DataFrame:
    """Enrolments inner-joined to student and subject, left-joined to the professor."""
    m, a, s, p = matriculas.alias("m"), alumnos.alias("a"), asignaturas.alias("s"), profesores.alias("p")
    return (m.join(a, F.col("m.alumno_id") == F.col("a.id"))
            .join(s, F.col("m.asignatura_id") == F.col("s.id"))
            .join(p, F.col("s.profesor_id") == F.col("p.id"), "left")
            .select(F.col("m.id").alias("matricula_id"), F.col("m.alumno_id").alias("alumno_id"),
                    full_name(F.col("a.nombre"), F.col("a.apellido")).alias("nombre_alumno"),
                    F.col("a.numero_expediente").alias("numero_expediente"),
                    F.col("p.id").alias("profesor_id"),
                    full_name(F.col("p.nombre"), F.col("p.apellido")).alias("nombre_profesor"),
                    F.col("p.departamento").alias("departamento"),
                    F.col("m.asignatura_id").alias("asignatura_id"), F.col("s.nombre").alias("nombre_asignatura"),
                    F.col("s.codigo").alias("codigo"), F.col("s.creditos").alias("creditos"),
                    F.col("m.calificacion").alias("calificacion"), F.col("m.fecha_matricula").alias("fecha_matricula")))


def build_academic_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return academic_view(*(load(spark, data_dir, t) for t in ("matriculas", "alumnos", "asignaturas", "profesores")))


def write_academic_view(spark: SparkSession, data_dir: str, out_path: str) -> str:
    """Materialise the view as a table."""
    return save_snapshot(build_academic_view(spark, data_dir), out_path)


BUILD_ACADEMIC_VIEW_SQL = """
SELECT m.id AS matricula_id, m.alumno_id, a.nombre || ' ' || a.apellido AS nombre_alumno, a.numero_expediente,
       p.id AS profesor_id, p.nombre || ' ' || p.apellido AS nombre_profesor, p.departamento,
       m.asignatura_id, s.nombre AS nombre_asignatura, s.codigo, s.creditos, m.calificacion, m.fecha_matricula
FROM matriculas m JOIN alumnos a ON m.alumno_id = a.id JOIN asignaturas s ON m.asignatura_id = s.id
LEFT JOIN profesores p ON s.profesor_id = p.id
"""


def enrolment_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    m = load(spark, data_dir, "matriculas").alias("m")
    a = load(spark, data_dir, "alumnos").alias("a")
    s = load(spark, data_dir, "asignaturas").alias("s")
    p = load(spark, data_dir, "profesores").alias("p")
    return (m.join(a, F.col("m.alumno_id") == F.col("a.id"))
            .join(s, F.col("m.asignatura_id") == F.col("s.id"))
            .join(p, F.col("s.profesor_id") == F.col("p.id"), "left")
            .select(F.col("m.id").alias("id"), F.col("m.fecha_matricula").alias("fecha_matricula"),
                    F.col("m.calificacion").alias("calificacion"), labels.grade_status(F.col("m.calificacion")).alias("estado"),
                    F.col("m.alumno_id").alias("alumno_id"), full_name(F.col("a.nombre"), F.col("a.apellido")).alias("alumno"),
                    F.col("a.saldo").alias("saldo"), F.col("m.asignatura_id").alias("asignatura_id"),
                    F.col("s.nombre").alias("asignatura"), F.col("s.codigo").alias("codigo"), F.col("s.precio").alias("precio"),
                    full_name(F.col("p.nombre"), F.col("p.apellido")).alias("profesor")))


ENROLMENT_DETAIL_SQL = """
SELECT m.id, m.fecha_matricula, m.calificacion,
       CASE WHEN m.calificacion IS NULL THEN 'Pendiente' WHEN m.calificacion >= 5 THEN 'Aprobado' ELSE 'Suspendido' END AS estado,
       m.alumno_id, a.nombre || ' ' || a.apellido AS alumno, a.saldo, m.asignatura_id, s.nombre AS asignatura, s.codigo, s.precio,
       p.nombre || ' ' || p.apellido AS profesor
FROM matriculas m JOIN alumnos a ON m.alumno_id = a.id JOIN asignaturas s ON m.asignatura_id = s.id
LEFT JOIN profesores p ON s.profesor_id = p.id
"""


def student_enrolment_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each student's enrolments in subject-name order (position within the student)."""
    m = load(spark, data_dir, "matriculas").alias("m")
    a = load(spark, data_dir, "alumnos").select("id").alias("a")
    s = load(spark, data_dir, "asignaturas").alias("s")
    rows = (m.join(a, F.col("m.alumno_id") == F.col("a.id"), "left_semi").alias("m")
            .join(s, F.col("m.asignatura_id") == F.col("s.id"))
            .select(F.col("m.alumno_id").alias("alumno_id"), F.col("m.id").alias("matricula_id"),
                    F.col("s.nombre").alias("asignatura"), F.col("s.codigo").alias("codigo"),
                    F.col("s.creditos").alias("creditos"), F.col("m.fecha_matricula").alias("fecha_matricula"),
                    F.col("m.calificacion").alias("calificacion")))
    return positions(rows, [F.col("asignatura"), F.col("matricula_id")], "orden", within=["alumno_id"])


STUDENT_ENROLMENT_LISTS_SQL = """
SELECT m.alumno_id, m.id AS matricula_id, s.nombre AS asignatura, s.codigo, s.creditos, m.fecha_matricula, m.calificacion,
       CAST(row_number() OVER (PARTITION BY m.alumno_id ORDER BY s.nombre, m.id) AS INTEGER) AS orden
FROM matriculas m JOIN asignaturas s ON m.asignatura_id = s.id
WHERE m.alumno_id IN (SELECT id FROM alumnos)
"""


def subject_student_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students of every subject in surname order, and subjects of every professor in name order."""
    m = load(spark, data_dir, "matriculas").alias("m")
    a = load(spark, data_dir, "alumnos").alias("a")
    s = load(spark, data_dir, "asignaturas").alias("s")
    p = load(spark, data_dir, "profesores").select("id").alias("p")
    students = (m.join(a, F.col("m.alumno_id") == F.col("a.id"))
                .join(s.select("id").alias("s"), F.col("m.asignatura_id") == F.col("s.id"), "left_semi")
                .select(F.lit("asignatura").alias("lista"), F.col("m.id").alias("ref"),
                        F.col("m.asignatura_id").alias("padre"), F.col("m.alumno_id").alias("hijo"),
                        F.concat(F.col("a.apellido"), F.lit(", "), F.col("a.nombre")).alias("etiqueta"),
                        F.col("a.apellido").alias("_k1"), F.col("a.nombre").alias("_k2")))
    subjects = (s.join(p, F.col("s.profesor_id") == F.col("p.id"), "left_semi")
                .select(F.lit("profesor").alias("lista"), F.col("id").alias("ref"), F.col("profesor_id").alias("padre"),
                        F.col("id").alias("hijo"), F.col("nombre").alias("etiqueta"),
                        F.col("nombre").alias("_k1"), F.lit("").alias("_k2")))
    both = students.unionByName(subjects)
    out = positions(both, [F.col("_k1"), F.col("_k2"), F.col("ref")], "orden", within=["lista", "padre"])
    return out.select("lista", "ref", "padre", "hijo", "etiqueta", "orden")


SUBJECT_STUDENT_LISTS_SQL = """
SELECT 'asignatura' AS lista, m.id AS ref, m.asignatura_id AS padre, m.alumno_id AS hijo,
       a.apellido || ', ' || a.nombre AS etiqueta,
       CAST(row_number() OVER (PARTITION BY m.asignatura_id ORDER BY a.apellido, a.nombre, m.id) AS INTEGER) AS orden
FROM matriculas m JOIN alumnos a ON m.alumno_id = a.id
WHERE m.asignatura_id IN (SELECT id FROM asignaturas)
UNION ALL
SELECT 'profesor', s.id, s.profesor_id, s.id, s.nombre,
       CAST(row_number() OVER (PARTITION BY s.profesor_id ORDER BY s.nombre, s.id) AS INTEGER)
FROM asignaturas s WHERE s.profesor_id IN (SELECT id FROM profesores)
"""


def enrolments_per_student(spark: SparkSession, data_dir: str) -> DataFrame:
    a = load(spark, data_dir, "alumnos").select("id", "nombre", "apellido", "email", "numero_expediente", "saldo")
    m = load(spark, data_dir, "matriculas")
    return with_child_count(a, m, "alumno_id", "num_matriculas")


ENROLMENTS_PER_STUDENT_SQL = """
SELECT a.id, a.nombre, a.apellido, a.email, a.numero_expediente, a.saldo, coalesce(c.n, 0) AS num_matriculas
FROM alumnos a LEFT JOIN (SELECT alumno_id, count(*) AS n FROM matriculas GROUP BY alumno_id) c ON c.alumno_id = a.id
"""


def students_per_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    s = load(spark, data_dir, "asignaturas").alias("s")
    p = load(spark, data_dir, "profesores").alias("p")
    base = (s.join(p, F.col("s.profesor_id") == F.col("p.id"), "left")
            .select(F.col("s.id").alias("id"), F.col("s.nombre").alias("nombre"), F.col("s.codigo").alias("codigo"),
                    F.col("s.creditos").alias("creditos"), F.col("s.precio").alias("precio"),
                    F.col("s.limite_alumnos").alias("limite_alumnos"),
                    full_name(F.col("p.nombre"), F.col("p.apellido")).alias("profesor")))
    return with_child_count(base, load(spark, data_dir, "matriculas"), "asignatura_id", "num_alumnos")


STUDENTS_PER_SUBJECT_SQL = """
SELECT s.id, s.nombre, s.codigo, s.creditos, s.precio, s.limite_alumnos, p.nombre || ' ' || p.apellido AS profesor,
       coalesce(c.n, 0) AS num_alumnos
FROM asignaturas s LEFT JOIN profesores p ON s.profesor_id = p.id
LEFT JOIN (SELECT asignatura_id, count(*) AS n FROM matriculas GROUP BY asignatura_id) c ON c.asignatura_id = s.id
"""


def subjects_per_professor(spark: SparkSession, data_dir: str) -> DataFrame:
    p = load(spark, data_dir, "profesores")
    return with_child_count(p, load(spark, data_dir, "asignaturas"), "profesor_id", "num_asignaturas")


SUBJECTS_PER_PROFESSOR_SQL = """
SELECT p.id, p.nombre, p.apellido, p.email, p.departamento, p.fecha_contratacion, coalesce(c.n, 0) AS num_asignaturas
FROM profesores p LEFT JOIN (SELECT profesor_id, count(*) AS n FROM asignaturas GROUP BY profesor_id) c ON c.profesor_id = p.id
"""


def subject_seat_status(spark: SparkSession, data_dir: str) -> DataFrame:
    s = load(spark, data_dir, "asignaturas").select("id", "codigo", "limite_alumnos")
    counted = with_child_count(s, load(spark, data_dir, "matriculas"), "asignatura_id", "inscritos")
    free = labels.free_seats("limite_alumnos", "inscritos")
    return counted.withColumn("libres", free).withColumn("estado", labels.seat_badge("libres"))


SUBJECT_SEAT_STATUS_SQL = """
SELECT id, codigo, limite_alumnos, inscritos, libres,
       CASE WHEN libres > 3 THEN 'ok' WHEN libres >= 1 THEN 'pocas' ELSE 'completa' END AS estado
FROM (
  SELECT s.id, s.codigo, s.limite_alumnos, coalesce(c.n, 0) AS inscritos,
         CASE WHEN s.limite_alumnos IS NULL OR s.limite_alumnos = 0 THEN NULL ELSE s.limite_alumnos - coalesce(c.n, 0) END AS libres
  FROM asignaturas s LEFT JOIN (SELECT asignatura_id, count(*) AS n FROM matriculas GROUP BY asignatura_id) c ON c.asignatura_id = s.id
) t
"""


def vendor_part_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    v = load(spark, data_dir, "proveedores")
    pt = load(spark, data_dir, "piezas")
    vp = load(spark, data_dir, "proveedor_piezas")
    return vp.join(v, "vendor_id").join(pt, "part_id").select("vendor_id", "vendor_name", "part_id", "part_name")


VENDOR_PART_CATALOG_SQL = """
SELECT vp.vendor_id, v.vendor_name, vp.part_id, p.part_name
FROM proveedor_piezas vp JOIN proveedores v ON v.vendor_id = vp.vendor_id JOIN piezas p ON p.part_id = vp.part_id
"""


def parts_with_drawing_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    pt = load(spark, data_dir, "piezas")
    has = load(spark, data_dir, "planos").select("part_id").distinct().withColumn("tiene_plano", F.lit(True))
    return (pt.join(has, "part_id", "left")
            .select("part_id", "part_name", F.coalesce(F.col("tiene_plano"), F.lit(False)).alias("tiene_plano")))


PARTS_WITH_DRAWING_FLAG_SQL = """
SELECT part_id, part_name, part_id IN (SELECT part_id FROM planos) AS tiene_plano FROM piezas
"""


def catalog_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id/label lists for selection menus, with the 1-based position in each list."""
    p = load(spark, data_dir, "profesores").select(
        F.lit("profesores").alias("lista"), "id", full_name("nombre", "apellido").alias("nombre"),
        F.col("apellido").alias("_k"), F.col("id").alias("_id"))
    s = load(spark, data_dir, "asignaturas").select(
        F.lit("asignaturas").alias("lista"), "id", "nombre", F.col("nombre").alias("_k"), F.col("id").alias("_id"))
    v = load(spark, data_dir, "proveedores").select(
        F.lit("proveedores").alias("lista"), F.col("vendor_id").alias("id"), F.col("vendor_name").alias("nombre"),
        F.lit("").alias("_k"), F.col("vendor_id").alias("_id"))
    pt = load(spark, data_dir, "piezas").select(
        F.lit("piezas").alias("lista"), F.col("part_id").alias("id"), F.col("part_name").alias("nombre"),
        F.lit("").alias("_k"), F.col("part_id").alias("_id"))
    rows = p.unionByName(s).unionByName(v).unionByName(pt)
    out = positions(rows, [F.col("_k"), F.col("_id")], "orden", within=["lista"])
    return out.select("lista", "id", "nombre", F.col("orden").cast("bigint").alias("orden"))


CATALOG_LISTS_SQL = """
SELECT 'profesores' AS lista, id, nombre || ' ' || apellido AS nombre, row_number() OVER (ORDER BY apellido, id) AS orden FROM profesores
UNION ALL SELECT 'asignaturas', id, nombre, row_number() OVER (ORDER BY nombre, id) FROM asignaturas
UNION ALL SELECT 'proveedores', vendor_id, vendor_name, row_number() OVER (ORDER BY vendor_id) FROM proveedores
UNION ALL SELECT 'piezas', part_id, part_name, row_number() OVER (ORDER BY part_id) FROM piezas
"""


def load_part_drawings(spark: SparkSession, data_dir: str) -> DataFrame:
    d = load(spark, data_dir, "planos")
    pt = load(spark, data_dir, "piezas")
    return (d.join(pt, "part_id", "left")
            .select("part_id", "part_name", F.lower("file_extension").alias("extension"),
                    labels.mime_type("file_extension").alias("mime"),
                    F.octet_length("drawing_data").cast("bigint").alias("bytes"), "drawing_data"))


LOAD_PART_DRAWINGS_SQL = """
SELECT d.part_id, p.part_name, lower(d.file_extension) AS extension,
       CASE lower(d.file_extension) WHEN 'png' THEN 'image/png' WHEN 'jpg' THEN 'image/jpeg' WHEN 'jpeg' THEN 'image/jpeg'
            WHEN 'gif' THEN 'image/gif' ELSE 'application/octet-stream' END AS mime,
       octet_length(d.drawing_data) AS bytes, d.drawing_data
FROM planos d LEFT JOIN piezas p ON p.part_id = d.part_id
"""


def enrolment_history_per_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each student's enrolments in date order (then enrolment id) with running
    credits and running spend at the subjects' current prices. Running sums are
    prefix scans split by year, so a student with a very long history is not one
    task."""
    m = load(spark, data_dir, "matriculas").alias("m")
    a = load(spark, data_dir, "alumnos").select("id")
    s = load(spark, data_dir, "asignaturas").select(F.col("id").alias("_sid"), "creditos", "precio")
    rows = (m.join(a, F.col("m.alumno_id") == a["id"], "left_semi")
            .join(s, F.col("asignatura_id") == F.col("_sid"))
            .select("alumno_id", F.col("id").alias("matricula_id"), "fecha_matricula", "asignatura_id",
                    F.col("creditos").cast("bigint").alias("creditos"),
                    F.coalesce("precio", F.lit(0)).cast("decimal(18,2)").alias("precio")))
    scanned = exclusive_prefix(rows, ["alumno_id"], ["fecha_matricula", "matricula_id"],
                               F.year("fecha_matricula").cast("bigint"),
                               sums=[("_c", "creditos"), ("_g", "precio")])
    return scanned.select("alumno_id", "matricula_id", "fecha_matricula", "asignatura_id", "creditos",
                          (F.col("_c") + F.col("creditos")).alias("creditos_acumulados"),
                          (F.col("_g") + F.col("precio")).cast("decimal(18,2)").alias("gasto_acumulado"))


ENROLMENT_HISTORY_PER_STUDENT_SQL = """
SELECT m.alumno_id, m.id AS matricula_id, m.fecha_matricula, m.asignatura_id, CAST(s.creditos AS BIGINT) AS creditos,
       sum(s.creditos) OVER w AS creditos_acumulados,
       CAST(sum(coalesce(s.precio, 0)) OVER w AS DECIMAL(18,2)) AS gasto_acumulado
FROM matriculas m JOIN asignaturas s ON s.id = m.asignatura_id
WHERE m.alumno_id IN (SELECT id FROM alumnos)
WINDOW w AS (PARTITION BY m.alumno_id ORDER BY m.fecha_matricula, m.id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
