"""Accent- and case-blind search, edit distance and trigram similarity over
subjects and students, as single-value filters and as whole-table joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claustro.functions.text import edit_distance, edit_distance_within, fold, name_key, similarity, trigrams
from claustro.operators.fuzzy import edit_one_self_join, trigram_self_join
from claustro.operators.paging import positions
from claustro.sources.tables import load


def _trgm_sql(x: str) -> str:
    """DuckDB expression for the trigram set of a text (reference SQL only)."""
    return (f"list_distinct(flatten(list_transform(list_filter(regexp_split_to_array(lower(coalesce({x}, '')), "
            f"'[^\\p{{L}}\\p{{N}}]+'), lambda w: length(w) > 0), lambda w: list_transform(range(1, length(w) + 2), "
            f"lambda i: substring('  ' || w || ' ', i, 3)))))")


def _sim_sql(a: str, b: str) -> str:
    ta, tb = _trgm_sql(a), _trgm_sql(b)
    return (f"CASE WHEN len(list_distinct(list_concat({ta}, {tb}))) = 0 THEN 0.0 ELSE "
            f"len(list_intersect({ta}, {tb})) / len(list_distinct(list_concat({ta}, {tb}))) END")


def fold_student_names(spark: SparkSession, data_dir: str) -> DataFrame:
    a = load(spark, data_dir, "alumnos")
    return a.select("id", fold("nombre").alias("nombre_plano"), fold("apellido").alias("apellido_plano"))


def possible_duplicate_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students whose full name another one has too, apart from case, accents and spacing, and whether a birth date is shared as well.

    Names and dates are counted first, so a very common name costs one partial row per task."""
    rows = load(spark, data_dir, "alumnos").select(F.col("id").alias("alumno_id"), name_key("nombre", "apellido").alias("clave"), "fecha_nacimiento")
    dates = rows.groupBy("clave", "fecha_nacimiento").agg(F.count(F.lit(1)).alias("con_fecha"))
    names = dates.groupBy("clave").agg(F.sum("con_fecha").alias("registros")).where("registros > 1")
    dates = dates.where("con_fecha > 1 and fecha_nacimiento is not null")
    return (rows.join(names, "clave").join(dates, ["clave", "fecha_nacimiento"], "left")
            .select("alumno_id", "clave", "registros", F.col("con_fecha").isNotNull().alias("misma_fecha")))


def subject_name_contains_unaccented(spark: SparkSession, data_dir: str, text: str = "PROGRAMACION") -> DataFrame:
    s = load(spark, data_dir, "asignaturas")
    return s.filter(fold("nombre").contains(fold(F.lit(text)))).select("id", "codigo", "nombre")


def change_emails_matching_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change rows matched to students by lower-cased e-mail (equi-join on the folded key)."""
    ch = (load(spark, data_dir, "cambios_alumnos").dropDuplicates(["cambio_id"])
          .filter(F.col("email").isNotNull()).select("cambio_id", F.col("email").alias("email_cambio")))
    a = load(spark, data_dir, "alumnos").select(F.col("id").alias("alumno_id"), F.col("email").alias("email_alumno"))
    return (ch.join(a, F.lower("email_cambio") == F.lower("email_alumno"))
            .select("cambio_id", "alumno_id", "email_cambio", "email_alumno"))


CHANGE_EMAILS_MATCHING_STUDENTS_SQL = """
SELECT DISTINCT c.cambio_id, a.id AS alumno_id, c.email AS email_cambio, a.email AS email_alumno
FROM cambios_alumnos c JOIN alumnos a ON lower(c.email) = lower(a.email)
"""


def code_edit_distance(spark: SparkSession, data_dir: str, target: str = "PRG1001") -> DataFrame:
    s = load(spark, data_dir, "asignaturas")
    return s.select("id", "codigo", edit_distance("codigo", target).cast("int").alias("distancia"))


CODE_EDIT_DISTANCE_SQL = "SELECT id, codigo, CAST(levenshtein(codigo, 'PRG1001') AS INTEGER) AS distancia FROM asignaturas"


def codes_within_edit_distance(spark: SparkSession, data_dir: str, target: str = "GDD1201", bound: int = 2) -> DataFrame:
    s = load(spark, data_dir, "asignaturas")
    near = s.select("id", "codigo", edit_distance_within("codigo", target, bound).cast("int").alias("distancia")) \
        .filter(F.col("distancia").isNotNull())
    return positions(near, [F.col("distancia"), F.col("codigo"), F.col("id")], "puesto") \
        .select("id", "codigo", "distancia", "puesto")


CODES_WITHIN_EDIT_DISTANCE_SQL = """
SELECT id, codigo, distancia, CAST(row_number() OVER (ORDER BY distancia, codigo, id) AS INTEGER) AS puesto
FROM (SELECT id, codigo, CAST(levenshtein(codigo, 'GDD1201') AS INTEGER) AS distancia FROM asignaturas) t
WHERE distancia <= 2
"""


def subject_name_trigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    s = load(spark, data_dir, "asignaturas")
    return s.select("id", F.explode(trigrams("nombre")).alias("trigrama"))


SUBJECT_NAME_TRIGRAMS_SQL = f"SELECT id, unnest({_trgm_sql('nombre')}) AS trigrama FROM asignaturas"


def subject_trigram_search(spark: SparkSession, data_dir: str, text: str = "Programacion", threshold: float = 0.3) -> DataFrame:
    s = load(spark, data_dir, "asignaturas")
    return (s.select("id", "nombre", similarity(F.col("nombre"), F.lit(text)).alias("similitud"))
            .filter(F.col("similitud") >= threshold))


SUBJECT_TRIGRAM_SEARCH_SQL = f"""
SELECT id, nombre, similitud FROM (SELECT id, nombre, {_sim_sql('nombre', "'Programacion'")} AS similitud FROM asignaturas) t
WHERE similitud >= 0.3
"""


def six_credit_trigram_search(spark: SparkSession, data_dir: str, text: str = "datos", threshold: float = 0.3,
                              credits: int = 6) -> DataFrame:
    s = load(spark, data_dir, "asignaturas").filter(F.col("creditos") == credits)
    return (s.select("id", "codigo", "nombre", similarity(F.col("nombre"), F.lit(text)).alias("similitud"))
            .filter(F.col("similitud") >= threshold))


SIX_CREDIT_TRIGRAM_SEARCH_SQL = f"""
SELECT id, codigo, nombre, similitud
FROM (SELECT id, codigo, nombre, {_sim_sql('nombre', "'datos'")} AS similitud FROM asignaturas WHERE creditos = 6) t
WHERE similitud >= 0.3
"""


def surname_trigram_join(spark: SparkSession, data_dir: str, threshold: float = 0.6) -> DataFrame:
    a = load(spark, data_dir, "alumnos")
    return trigram_self_join(a, "apellido", threshold).select(
        F.col("a").alias("apellido_a"), F.col("b").alias("apellido_b"), "similitud")


SURNAME_TRIGRAM_JOIN_SQL = f"""
WITH v AS (SELECT apellido, {_trgm_sql('apellido')} AS g FROM (SELECT DISTINCT apellido FROM alumnos WHERE apellido IS NOT NULL))
SELECT * FROM (
  SELECT x.apellido AS apellido_a, y.apellido AS apellido_b,
         CASE WHEN len(list_distinct(list_concat(x.g, y.g))) = 0 THEN 0.0
              ELSE len(list_intersect(x.g, y.g)) / len(list_distinct(list_concat(x.g, y.g))) END AS similitud
  FROM v x JOIN v y ON x.apellido < y.apellido
) t WHERE similitud >= 0.6
"""


def code_edit_join(spark: SparkSession, data_dir: str) -> DataFrame:
    s = load(spark, data_dir, "asignaturas")
    return edit_one_self_join(s, "codigo").select(
        F.col("a").alias("codigo_a"), F.col("b").alias("codigo_b"), F.lit(1).alias("distancia"))


CODE_EDIT_JOIN_SQL = """
WITH v AS (SELECT DISTINCT codigo FROM asignaturas WHERE codigo IS NOT NULL)
SELECT x.codigo AS codigo_a, y.codigo AS codigo_b, 1 AS distancia
FROM v x JOIN v y ON x.codigo < y.codigo WHERE levenshtein(x.codigo, y.codigo) = 1
"""
