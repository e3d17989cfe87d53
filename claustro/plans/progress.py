"""How students get on: transcripts, activity of starting years, and subjects that share students."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claustro.functions.labels import PASS_MARK, round_half_up_ratio
from claustro.session import stored
from claustro.sources.tables import load


def student_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per student: subjects passed, failed and pending, credits earned and the credit-weighted mean grade.

    The best grade counts where a student enrolled in a subject more than once. It is found before
    anything is joined, so a student with very many enrolments is a row per subject from there on."""
    subjects = load(spark, data_dir, "asignaturas").select(F.col("id").alias("asignatura_id"), "creditos").dropDuplicates(["asignatura_id"])
    best = (load(spark, data_dir, "matriculas").groupBy("alumno_id", "asignatura_id").agg(F.max("calificacion").alias("nota"))
            .join(subjects, "asignatura_id"))
    passed, graded = F.col("nota") >= PASS_MARK, F.col("nota").isNotNull()
    points = F.sum((F.col("nota") * 100).cast("bigint") * F.col("creditos"))
    weight = F.sum(F.when(graded, F.col("creditos")))
    sums = best.groupBy("alumno_id").agg(
        F.count_if(passed).alias("aprobadas"), F.count_if(graded & ~passed).alias("suspensas"), F.count_if(~graded).alias("pendientes"),
        F.sum(F.when(passed, F.col("creditos"))).alias("creditos"), points.alias("_points"), weight.alias("_weight"))
    none = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    mean = F.when(F.col("_weight") > 0, round_half_up_ratio("_points", "_weight", "decimal(6,2)"))
    return load(spark, data_dir, "alumnos").select(F.col("id").alias("alumno_id")).join(sums, "alumno_id", "left").select(
        "alumno_id", none("aprobadas"), none("suspensas"), none("pendientes"), none("creditos"), mean.alias("nota_media"))


STUDENT_TRANSCRIPTS_SQL = """
WITH b AS (SELECT m.alumno_id, m.asignatura_id, max(m.calificacion) AS nota, any_value(s.creditos) AS c
           FROM matriculas m JOIN asignaturas s ON s.id = m.asignatura_id GROUP BY 1, 2),
t AS (SELECT a.id, count(*) FILTER (nota >= 5) AS ap, count(*) FILTER (nota < 5) AS su, count(*) FILTER (b.alumno_id IS NOT NULL AND nota IS NULL) AS pe,
             coalesce(sum(c) FILTER (nota >= 5), 0) AS cr, CAST(sum(nota * 100 * c) AS HUGEINT) AS p, CAST(sum(c) FILTER (nota IS NOT NULL) AS HUGEINT) AS w
      FROM alumnos a LEFT JOIN b ON b.alumno_id = a.id GROUP BY a.id)
SELECT id AS alumno_id, ap AS aprobadas, su AS suspensas, pe AS pendientes, CAST(cr AS BIGINT) AS creditos,
       CASE WHEN w > 0 THEN CAST((2 * p + w) // (2 * w) AS DECIMAL(18,0)) / 100 END AS nota_media FROM t
"""


def cohort_activity_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per starting year and later year: how many of the students who first enrolled then have an enrolment, and their share.

    A student's enrolments of a year are one row before they meet the student table."""
    students = load(spark, data_dir, "alumnos").select(F.col("id").alias("alumno_id"))
    years = (load(spark, data_dir, "matriculas").select("alumno_id", F.year("fecha_matricula").alias("anio")).distinct()
             .join(students, "alumno_id", "left_semi"))
    first = years.groupBy("alumno_id").agg(F.min("anio").alias("cohorte"), F.collect_list("anio").alias("anios"))  # a row per year at most
    size = first.groupBy("cohorte").agg(F.count(F.lit(1)).alias("alumnos"))
    active = first.select("cohorte", F.explode("anios").alias("anio")).groupBy("cohorte", "anio").agg(F.count(F.lit(1)).alias("activos"))
    return active.join(size, "cohorte").select("cohorte", "anio", "activos", "alumnos",
                                               round_half_up_ratio(F.col("activos") * 10_000, "alumnos", "decimal(5,2)").alias("porcentaje"))


COHORT_ACTIVITY_BY_YEAR_SQL = """
WITH y AS (SELECT DISTINCT alumno_id, year(fecha_matricula) AS anio FROM matriculas WHERE alumno_id IN (SELECT id FROM alumnos)),
c AS (SELECT alumno_id, min(anio) AS cohorte FROM y GROUP BY 1), n AS (SELECT cohorte, count(*) AS alumnos FROM c GROUP BY 1)
SELECT CAST(cohorte AS INT) AS cohorte, CAST(anio AS INT) AS anio, count(*) AS activos, any_value(alumnos) AS alumnos,
       CAST((20000 * count(*) + any_value(alumnos)) // (2 * any_value(alumnos)) AS DECIMAL(18,0)) / 100 AS porcentaje
FROM y JOIN c USING (alumno_id) JOIN n USING (cohorte) GROUP BY 1, 2
"""


#: Students with more subjects than this don't have their pairs written out, if they are among the few with most.
BUSY_SUBJECTS, MOST_BUSY = 500, 4


def _ranked_by_share(pairs: DataFrame, most: int) -> DataFrame:
    """The `most` others (otra_id) of each subject with the largest part of students in common.

    `n` and `m` are the students of the two, `comunes` those of both. Fractions are compared exactly, by 62 binary
    digits: more than it takes to tell apart fractions of counts below 2**31."""
    union = F.col("n") + F.col("m") - F.col("comunes")
    digits = lambda rest: F.call_function("div", F.shiftleft(rest, 31), union)
    share = [digits(F.col("comunes")), digits(F.shiftleft("comunes", 31) % union)]
    rank = Window.partitionBy("asignatura_id").orderBy(F.desc("_high"), F.desc("_low"), "otra_id")
    return (pairs.withColumns({"_high": share[0], "_low": share[1]}).withColumn("puesto", F.row_number().over(rank))
            .where(F.col("puesto") <= most).drop("_high", "_low"))


def related_subjects(spark: SparkSession, data_dir: str, most: int = 10) -> DataFrame:
    """For each subject the other subjects that share the largest part of their students with it.

    Pairs are formed within one student's subjects and counted, each pair once for both directions. The few students
    who take very many subjects would make most of them. They are bits of a number that each subject carries instead:
    the bits that two subjects share are counted for every pair."""
    students = load(spark, data_dir, "alumnos").select(F.col("id").alias("alumno_id"))
    subjects = load(spark, data_dir, "asignaturas").select(F.col("id").alias("asignatura_id"))
    taken = stored(load(spark, data_dir, "matriculas").select("alumno_id", "asignatura_id").distinct()
                   .join(subjects, "asignatura_id", "left_semi").join(students, "alumno_id", "left_semi"))
    count = F.count(F.lit(1))
    busy = [r[0] for r in taken.groupBy("alumno_id").agg(count.alias("k")).where(F.col("k") > BUSY_SUBJECTS)
            .orderBy(F.desc("k"), "alumno_id").limit(MOST_BUSY).collect()]
    bit = F.lit(0)
    for k, student in enumerate(busy):
        bit = F.when(F.col("alumno_id") == student, F.lit(1 << k)).otherwise(bit)
    sizes = taken.groupBy("asignatura_id").agg(count.alias("n"), F.bit_or(bit).alias("bits"))
    others = sizes.select(F.col("asignatura_id").alias("otra_id"), F.col("n").alias("m"), F.col("bits").alias("_bits"))
    shared_bits = F.bit_count(F.col("bits").bitwiseAND(F.col("_bits")))

    lists = taken.where(~F.col("alumno_id").isin(busy)).groupBy("alumno_id").agg(F.array_sort(F.collect_list("asignatura_id")).alias("s"))
    later = F.explode(F.slice("s", F.col("i") + 2, F.size("s")))
    # The sizes are a row per subject: hashing them spares a sort of all pairs. A pair is one row until it is ranked from both sides.
    counted = (lists.select("s", F.posexplode("s").alias("i", "a")).select(F.col("a").alias("asignatura_id"), later.alias("otra_id"))
               .groupBy("asignatura_id", "otra_id").agg(count.alias("comunes"))
               .join(sizes.hint("shuffle_hash"), "asignatura_id").join(others.hint("shuffle_hash"), "otra_id")
               .withColumn("comunes", F.col("comunes") + shared_bits))
    ends = ["asignatura_id", "otra_id", "n", "m"]
    seen_from = lambda *names: F.struct(*[F.col(c).alias(end) for c, end in zip(names, ends)])
    pairs = (counted.select("comunes", F.explode(F.array(seen_from(*ends), seen_from("otra_id", "asignatura_id", "m", "n"))).alias("p"))
             .select("p.*", "comunes"))
    cols = [*ends, "comunes"]
    best = _ranked_by_share(pairs, most)
    if busy:
        # Of subjects with the same bits and no other student in common with this one, the smallest come first; one may be this one.
        smallest = others.where("_bits != 0").withColumn("_k", F.row_number().over(Window.partitionBy("_bits").orderBy("m", "otra_id")))
        by_bits = (sizes.join(F.broadcast(smallest.where(F.col("_k") <= most + 1)), (shared_bits > 0) & (F.col("asignatura_id") != F.col("otra_id")))
                   .withColumn("comunes", shared_bits.cast("bigint")).select(*cols))
        # A pair that is in both has its full count in the first.
        best = _ranked_by_share(best.select(*cols).unionByName(by_bits).groupBy(*cols[:-1]).agg(F.max("comunes").alias("comunes")), most)
    return best.select("asignatura_id", "otra_id", "puesto", "comunes", (F.col("comunes") / (F.col("n") + F.col("m") - F.col("comunes"))).alias("similitud"))


RELATED_SUBJECTS_SQL = """
WITH t AS (SELECT DISTINCT alumno_id, asignatura_id FROM matriculas WHERE alumno_id IN (SELECT id FROM alumnos) AND asignatura_id IN (SELECT id FROM asignaturas)),
n AS (SELECT asignatura_id, count(*) AS n FROM t GROUP BY 1),
p AS (SELECT a.asignatura_id, b.asignatura_id AS otra_id, count(*) AS comunes FROM t a JOIN t b USING (alumno_id)
      WHERE a.asignatura_id <> b.asignatura_id GROUP BY 1, 2),
r AS (SELECT p.*, comunes / (x.n + y.n - comunes) AS similitud FROM p JOIN n x ON x.asignatura_id = p.asignatura_id JOIN n y ON y.asignatura_id = p.otra_id)
SELECT * FROM (SELECT asignatura_id, otra_id, CAST(row_number() OVER (PARTITION BY asignatura_id ORDER BY similitud DESC, otra_id) AS INT) AS puesto,
                      comunes, similitud FROM r) WHERE puesto <= 10
"""
