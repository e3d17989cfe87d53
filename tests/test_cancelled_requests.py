"""Requests and cancellations in one order, against a model that takes one event at a time."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from claustro.plans import cancelled_requests
from claustro.sources.tables import load, load_tables
from serial_models import enrol_serial

LIST = "matricula_id long, seq long, cancelado_en timestamp_ntz"


def _cancellations(spark, data_dir):
    """Every third enrolment is cancelled before some request, among them many of the pairs that are requested again."""
    seqs = [r.seq for r in load(spark, data_dir, "solicitudes").select("seq").distinct().orderBy("seq").collect()]
    wanted = load(spark, data_dir, "solicitudes").select("alumno_id", "asignatura_id").distinct()
    enrolled = load(spark, data_dir, "matriculas")
    again = [r.id for r in enrolled.join(wanted, ["alumno_id", "asignatura_id"], "left_semi").select("id").collect()]
    ids = sorted({r.id for r in enrolled.where("id % 3 = 0").select("id").collect()} | set(again))
    rows = [(k, seqs[k * 7919 % len(seqs)]) for k in [*ids, -1]]
    cancelled: dict[int, list[int]] = {}
    for k, seq in rows:
        cancelled.setdefault(seq, []).append(k)
    return spark.createDataFrame([(k, seq, dt.datetime(2025, 9, 1)) for k, seq in rows], LIST), cancelled


@pytest.mark.parametrize("folder,width", [("sf001", 50), ("odd", 1 << 16)])
def test_events_equal_serial_replay(spark, request, folder, width):
    data_dir = request.getfixturevalue(folder)
    listed, cancelled = _cancellations(spark, data_dir)
    refunds = {}
    expected = enrol_serial(data_dir, cancelled, refunds)
    assert expected != enrol_serial(data_dir) and refunds
    requests, *tables = load_tables(spark, data_dir, "solicitudes", "alumnos", "asignaturas", "matriculas")
    done = cancelled_requests.effective_cancellations(listed, *tables[1:])
    rows = cancelled_requests.decided_events(requests, done, *tables, width=width).collect()
    assert {r.numero: (r.aceptada, r.motivo, r.saldo_despues) for r in rows if r.tipo == "solicitud"} == expected
    assert {r.numero: r.saldo_despues for r in rows if r.tipo == "cancelacion"} == refunds
    assert len(rows) == len(expected) + len(refunds)


def test_written_tables_follow_the_events(spark, sf001, tmp_path):
    listed, cancelled = _cancellations(spark, sf001)
    refunds = {}
    expected = enrol_serial(sf001, cancelled, refunds)
    paths = cancelled_requests.write_enrolments_and_cancellations(spark, sf001, listed, str(tmp_path))
    before = {r.id for r in load(spark, sf001, "matriculas").collect()}
    after = {r.id for r in spark.read.parquet(paths["matriculas"]).collect()}
    assert before - after == set(refunds) and len(after - before) == sum(e[0] for e in expected.values())
    balances = {r.id: r.saldo for r in load(spark, sf001, "alumnos").collect()}
    steps = spark.read.parquet(paths["auditoria"]).join(
        spark.read.parquet(paths["eventos"]).select("tipo", "numero", "seq"), ["tipo", "numero"]).orderBy("seq", "tipo", "numero").collect()
    for step in steps:  # each change starts from the balance that the one before it left
        old, new = (json.loads(image)["saldo"] for image in (step.datos_anteriores, step.datos_nuevos))
        assert float(balances[step.registro_id]) == old != new
        balances[step.registro_id] = new
    assert {r.id: r.saldo and float(r.saldo) for r in spark.read.parquet(paths["alumnos"]).collect()} == {k: v and float(v) for k, v in balances.items()}


def test_a_pair_ends_with_the_last_of_its_enrolments(spark):
    enrolled = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (1, 2), (2, 1), (None, 1)], "alumno_id long, asignatura_id long")
    cancelled = spark.createDataFrame([(1, 1, 4), (1, 1, 8), (1, 2, 12), (None, 1, 16)], "alumno_id long, asignatura_id long, seq long")
    pairs = cancelled_requests._pairs_with_end(cancelled, enrolled).collect()
    assert sorted(pairs) == [(1, 1, 8), (1, 2, None), (2, 1, None)]
