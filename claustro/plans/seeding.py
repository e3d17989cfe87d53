"""Seeded synthetic values for the academic tables: random balances and seat
limits, and a sample of distinct enrolment pairs.

Randomness is a hash of the row key and a seed (xxhash64), so a rerun gives the
same values on any cluster layout, and no row ever leaves its partition except
for the pair de-duplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claustro.operators.paging import positions
from claustro.sources.tables import load

SEED = 42
_UNIT = float(1 << 53)


def uniform(*cols, seed: int = SEED) -> Column:
    """Hash-uniform double in [0, 1) from the given columns and a seed."""
    h = F.xxhash64(*cols, F.lit(seed))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_UNIT)


def random_balance(key, seed: int = SEED) -> Column:
    """Balance uniform in [200, 2500], rounded to cents."""
    return F.round(uniform(key, seed=seed) * 2300 + 200, 2).cast("decimal(10,2)")


def random_seat_limit(key, seed: int = SEED) -> Column:
    """Seat limit 8 + round-half-even(u * 17), in 8..25."""
    return (F.lit(8) + F.rint(uniform(key, seed=seed + 1) * 17)).cast("int")


def seed_balances_and_limits(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    a = load(spark, data_dir, "alumnos").select(F.lit("alumnos").alias("tabla"), "id",
                                                 random_balance(F.col("id"), seed).alias("saldo"),
                                                 F.lit(None).cast("int").alias("limite_alumnos"))
    s = load(spark, data_dir, "asignaturas").select(F.lit("asignaturas").alias("tabla"), "id",
                                                     F.lit(None).cast("decimal(10,2)").alias("saldo"),
                                                     random_seat_limit(F.col("id"), seed).alias("limite_alumnos"))
    return a.unionByName(s)


def sample_enrolments(alumnos: DataFrame, asignaturas: DataFrame, per_student: float = 2.0, seed: int = SEED,
                      first_day: str = "2024-01-01", days: int = 273, ungraded: float = 0.3) -> DataFrame:
    """Distinct (student, subject) pairs, about ``per_student`` per student: each
    student draws a few hash-chosen subject positions, repeats are dropped, and
    each drawn pair is kept with the probability that gives the expected rate.
    Dates fall in the ``days`` after ``first_day``; a share ``ungraded`` of the
    grades is null, the rest uniform in 0..10 with two decimals. The full
    student x subject product is never formed."""
    draws = int(per_student) + 3
    keep = min(1.0, per_student / draws)
    subjects = positions(asignaturas.select("id"), [F.col("id")], "subject_rank").select(
        F.col("id").alias("asignatura_id"), (F.col("subject_rank") - 1).alias("_pick"))
    n_subjects = asignaturas.select(F.count(F.lit(1))).scalar()
    picks = (alumnos.select(F.col("id").alias("alumno_id"))
             .withColumn("_j", F.explode(F.sequence(F.lit(0), F.lit(draws - 1))))
             .withColumn("_pick", F.pmod(F.xxhash64("alumno_id", "_j", F.lit(seed)), n_subjects))
             .join(subjects, "_pick")
             .select("alumno_id", "asignatura_id").distinct()
             .filter(uniform("alumno_id", "asignatura_id", seed=seed + 2) < keep))
    u_grade = uniform("alumno_id", "asignatura_id", seed=seed + 3)
    return picks.select(
        (F.col("alumno_id") * F.lit(1 << 20) + F.col("asignatura_id")).alias("id"), "alumno_id", "asignatura_id",
        F.date_add(F.lit(first_day).cast("date"),
                   (uniform("alumno_id", "asignatura_id", seed=seed + 4) * days).cast("int")).alias("fecha_matricula"),
        F.when(uniform("alumno_id", "asignatura_id", seed=seed + 5) < ungraded, F.lit(None))
        .otherwise(F.round(u_grade * 10, 2)).cast("decimal(4,2)").alias("calificacion"))


def seed_enrolment_sample(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    return sample_enrolments(load(spark, data_dir, "alumnos"), load(spark, data_dir, "asignaturas"), seed=seed)
