"""Translation JSON reading, keyed attach, catalogue maintenance and writes."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from claustro.plans import catalogue, table_rules, views
from claustro.sources.tables import CORE_TABLES, load


def _obj(text):
    """JSON object with the last value of a repeated key; anything else is None."""
    if text is None:
        return None
    try:
        pairs = json.loads(text, object_pairs_hook=lambda kv: kv)
    except ValueError:
        return None
    if not isinstance(pairs, list):
        return None
    return {k: v for k, v in pairs}


def _text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def test_cancellations_refund_current_price(spark, sf001, tmp_path):
    m, a, s = (load(spark, sf001, t) for t in ("matriculas", "alumnos", "asignaturas"))
    ids = m.filter(F.col("id") % 7 == 0).select(F.col("id").alias("matricula_id")).unionByName(
        spark.createDataFrame([(10 ** 15,)], "matricula_id bigint"))
    paths = catalogue.write_cancellations(m, a, s, ids, str(tmp_path))
    left = spark.read.parquet(paths["matriculas"])
    found = catalogue.cancellations(m, s, ids).filter("encontrada")
    assert left.count() == m.count() - found.count()
    assert spark.read.parquet(paths["errores"]).filter(F.col("matricula_id") == 10 ** 15).count() == 1
    before = {r.id: r.saldo for r in a.collect()}
    refunds = {}
    for r in found.collect():
        refunds[r.alumno_id] = refunds.get(r.alumno_id, 0) + (r.reembolso or 0)
    for r in spark.read.parquet(paths["alumnos"]).collect():
        if before[r.id] is not None:
            assert r.saldo == before[r.id] + refunds.get(r.id, 0)


def test_validated_load_counts_and_rerun(spark, sf001, tmp_path):
    counts = {r.tabla: r for r in table_rules.load_academic_tables(spark, sf001).collect()}
    for t, r in counts.items():
        assert r.leidas == r.cargadas + r.rechazadas
    p1 = table_rules.write_academic_tables(spark, sf001, str(tmp_path / "a"))
    p2 = table_rules.write_academic_tables(spark, sf001, str(tmp_path / "b"))
    for t in p1:
        x, y = spark.read.parquet(p1[t]), spark.read.parquet(p2[t])
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0
    assert spark.read.parquet(p1["matriculas"]).count() == counts["matriculas"].cargadas
    q = spark.read.parquet(p1["cuarentena"])
    assert q.count() == sum(r.rechazadas for r in counts.values())


def test_view_written_as_table(spark, sf001, tmp_path):
    path = views.write_academic_view(spark, sf001, str(tmp_path / "v"))
    assert spark.read.parquet(path).count() == views.build_academic_view(spark, sf001).count()


def test_binary_drawings_load_with_extension_and_type(spark, tmp_path):
    from claustro.functions.labels import mime_type
    from claustro.sources.tables import load_binary_files
    # made-up drawing bytes for the test
    files = {"12.png": b"\x89PNG\r\n\x1a\n", "7.JPG": b"\xff\xd8\xff", "30.svg": b"<svg/>"}
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    rows = {r.part_id: r for r in load_binary_files(spark, str(tmp_path / "*"))
            .select("part_id", "file_extension", "drawing_data", mime_type("file_extension").alias("mime")).collect()}
    assert rows[12].mime == "image/png" and bytes(rows[12].drawing_data) == files["12.png"]
    assert rows[7].file_extension == "JPG" and rows[7].mime == "image/jpeg"
    assert rows[30].mime == "application/octet-stream"


def test_repeated_cancellation_refunds_once(spark, sf001, tmp_path):
    from claustro.plans import catalogue
    from claustro.sources.tables import load
    m, a, s = (load(spark, sf001, t) for t in ("matriculas", "alumnos", "asignaturas"))
    row = m.join(a.selectExpr("id alumno_id"), "alumno_id").join(s.selectExpr("id asignatura_id", "precio").where("precio > 0"), "asignatura_id").first()
    ids = spark.createDataFrame([(row.id,), (row.id,)], "matricula_id long")
    out = catalogue.write_cancellations(m, a, s, ids, str(tmp_path))
    before = a.where(f"id = {row.alumno_id}").first().saldo or 0
    after = spark.read.parquet(out["alumnos"]).where(f"id = {row.alumno_id}").first().saldo or 0
    assert after in (0, before + row.precio)


def test_rules_send_broken_keys_to_the_rows(spark, sf001):
    """Enrolments are not dealt by student to find those of unknown ones."""
    flagged = table_rules.flagged_tables({t: load(spark, sf001, t) for t in CORE_TABLES})["matriculas"]
    plan = flagged._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "Exchange hashpartitioning" not in plan
