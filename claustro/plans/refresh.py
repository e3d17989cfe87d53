"""The nightly chain, in order: load and validate the core tables, apply the
student change feed, decide the enrolment requests, rebuild the academic view and
recompute the grade statistics. Each step writes its tables under one output
folder; the job returns what it wrote, table by table. Tables of one step that do
not depend on each other are written by concurrent Spark jobs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claustro.plans import stats
from claustro.plans.enrolment import apply_outcome, enrol_outcome
from claustro.plans.student_changes import FEED_REQUIRED, apply_changes, audit_changes
from claustro.plans.table_rules import validated_tables
from claustro.plans.views import academic_view
from claustro.operators.changes import normalize_feed
from claustro.session import scratch_path
from claustro.sources.tables import CORE_TABLES, load, save_snapshot


def nightly_refresh(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    written = []

    def save(df: DataFrame, step: str, name: str) -> DataFrame:
        path = f"{out_dir}/{step}/{name}.parquet"
        save_snapshot(df, path)
        back = spark.read.parquet(path)
        written.append((step, name, path))
        return back

    def save_all(step: str, frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
        with ThreadPoolExecutor(max_workers=4) as pool:
            futures = {name: pool.submit(save, df, step, name) for name, df in frames.items()}
            return {name: f.result() for name, f in futures.items()}

    # 1. load and validate
    checked = validated_tables({t: load(spark, data_dir, t) for t in CORE_TABLES})
    clean = {t: save(acc, "1_carga", t) for t, (acc, _) in checked.items()}
    quarantine = None
    for t, (_, rej) in checked.items():
        q = rej.select(F.lit(t).alias("tabla"), "id", "regla")
        quarantine = q if quarantine is None else quarantine.unionByName(q)
    save(quarantine, "1_carga", "cuarentena")
    # 2. student changes
    feed = normalize_feed(load(spark, data_dir, "cambios_alumnos"), "cambio_id", FEED_REQUIRED)
    # A student with enrolments can't be deleted: the final tables must keep the keys that step 1 enforces.
    enrolled = clean["matriculas"].select(F.col("alumno_id").alias("id")).distinct()
    refused = save(feed.filter("op = 'DELETE'").join(enrolled, "id", "left_semi").select("cambio_id", "id"), "2_cambios", "borrados_rechazados")
    feed = feed.join(refused, "cambio_id", "left_anti")
    alumnos = save(apply_changes(clean["alumnos"], feed), "2_cambios", "alumnos")
    save(audit_changes(clean["alumnos"], feed), "2_cambios", "auditoria_alumnos")
    # 3. enrolment requests
    res = save(enrol_outcome(load(spark, data_dir, "solicitudes"), alumnos, clean["asignaturas"], clean["matriculas"]),
               "3_solicitudes", "decisiones")
    new_enrolments, balances, balance_audit = apply_outcome(res, alumnos, clean["matriculas"])
    final_dir = f"{out_dir}/final"
    final = {
        "profesores": clean["profesores"], "asignaturas": clean["asignaturas"],
        "alumnos": save(balances, "final", "alumnos"),
        "matriculas": save(clean["matriculas"].unionByName(new_enrolments), "final", "matriculas"),
    }
    save(clean["profesores"], "final", "profesores")
    save(clean["asignaturas"], "final", "asignaturas")
    save(balance_audit, "3_solicitudes", "auditoria_saldos")
    # 4. academic view
    save(academic_view(final["matriculas"], final["alumnos"], final["asignaturas"], final["profesores"]), "4_vista", "vista")
    # 5. statistics over the refreshed tables
    save_all("5_estadisticas", {
        "meses_asignaturas": stats.monthly_subject_grouping_sets(spark, final_dir),
        "meses_alumnos": stats.monthly_student_rollup(spark, final_dir),
        "medias": stats.monthly_subject_mean(spark, final_dir),
        "top3": stats.top3_subjects_per_month(spark, final_dir),
        "trimestres": stats.quarterly_grade_totals(spark, final_dir),
    })
    counts = [spark.read.parquet(p).select(F.lit(step).alias("paso"), F.lit(name).alias("tabla"))
              .groupBy("paso", "tabla").agg(F.count(F.lit(1)).alias("filas")) for step, name, p in written]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def nightly_academic_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chain writing under a new folder of the session's shared work folder."""
    return nightly_refresh(spark, data_dir, scratch_path(spark, "refresh"))
