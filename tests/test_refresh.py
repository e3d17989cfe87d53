"""The nightly chain: each step's tables agree with the single jobs."""

from __future__ import annotations

from claustro.plans import refresh, table_rules


def test_chain_steps_are_consistent(spark, sf001, tmp_path):
    out = str(tmp_path / "chain")
    summary = {(r.paso, r.tabla): r.filas for r in refresh.nightly_refresh(spark, sf001, out).collect()}
    loaded = {r.tabla: r for r in table_rules.load_academic_tables(spark, sf001).collect()}
    for t, r in loaded.items():
        assert summary[("1_carga", t)] == r.cargadas
    assert summary[("1_carga", "cuarentena")] == sum(r.rechazadas for r in loaded.values())
    accepted = spark.read.parquet(f"{out}/3_solicitudes/decisiones.parquet").filter("aceptada").count()
    assert summary[("final", "matriculas")] == summary[("1_carga", "matriculas")] + accepted
    assert summary[("3_solicitudes", "auditoria_saldos")] == accepted
    assert summary[("final", "alumnos")] == summary[("2_cambios", "alumnos")]
    assert summary[("4_vista", "vista")] <= summary[("final", "matriculas")]
    assert summary[("5_estadisticas", "top3")] <= 3 * summary[("5_estadisticas", "medias")]
    final = {t: spark.read.parquet(f"{out}/final/{t}.parquet") for t in ("alumnos", "matriculas")}
    orphans = final["matriculas"].join(final["alumnos"].selectExpr("id alumno_id"), "alumno_id", "left_anti")
    assert orphans.where("alumno_id is not null").count() == 0
    assert summary[("2_cambios", "borrados_rechazados")] > 0
