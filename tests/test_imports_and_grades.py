"""Supplier import and grade lists: what is set aside, refused and written."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from claustro.plans import grade_lists, supplier_import
from claustro.sources.tables import SCHEMAS


def test_supplier_import_writes_new_rows_and_sets_bad_names_aside(spark, tmp_path):
    tables = {
        "supplier": ([(5, "Norte"), (2, None), (9, "x" * 256), (7, "ñ" * 255)], "s_suppkey long, s_name string"),
        "part": ([(1, "bolt"), (3, "bolt")], "p_partkey long, p_name string"),
        "lineitem": ([(5, 3), (5, 3), (2, 1), (None, 1), (7, 8)], "l_suppkey long, l_partkey long"),
        "proveedores": ([(40, "Norte")], SCHEMAS["proveedores"]), "piezas": ([], SCHEMAS["piezas"]), "proveedor_piezas": ([(40, 1)], SCHEMAS["proveedor_piezas"]),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    paths = supplier_import.write_supplier_import(spark, str(tmp_path), f"{tmp_path}/out")
    written = {t: sorted(tuple(r) for r in spark.read.parquet(p).collect()) for t, p in paths.items() if t != "apartados"}
    assert written == {"proveedores": [(40, "Norte"), (41, "Norte"), (42, "ñ" * 255)], "piezas": [(1, "bolt"), (2, "bolt")],
                       "proveedor_piezas": [(40, 1), (41, 2)]}
    assert {(r.tabla, r.clave) for r in spark.read.parquet(paths["apartados"]).collect()} == {("proveedores", 2), ("proveedores", 9)}


def test_grade_lists(spark, tmp_path):
    day = dt.date(2024, 9, 1)
    alumnos = spark.createDataFrame([(1, "E1"), (2, "E2"), (3, "E2")], "id long, numero_expediente string")
    asignaturas = spark.createDataFrame([(10, "MAT"), (11, "FIS")], "id long, codigo string")
    matriculas = spark.createDataFrame([
        (100, 1, 10, day, None), (101, 1, 10, day, Decimal("4.00")), (102, 1, 10, dt.date(2023, 1, 1), Decimal("9.00")),
        (103, 2, 11, day, None), (104, 3, 11, dt.date(2025, 1, 1), None), (105, None, 11, day, None)], SCHEMAS["matriculas"])
    entries = spark.createDataFrame([
        (1, "E1", "MAT", "5.00"), (2, "E1", "MAT", "6.50"), (3, "E1", "MAT", "10.01"), (4, "E1", "mat", "7.00"), (5, "E2", "FIS", "0.00"),
        (6, "E1", "FIS", "8.00"), (7, None, "FIS", "8.00"), (8, "E1", "MAT", None)],
        "seq long, numero_expediente string, codigo string, nota string")
    report = {r.seq: (r.motivo, r.matricula_id, r.calificacion_anterior)
              for r in grade_lists.posted_grades(entries, alumnos, asignaturas, matriculas).collect()}
    assert report == {1: ("sustituida", None, None), 2: (None, 101, Decimal("4.00")), 3: ("nota", None, None), 4: ("sin_matricula", None, None),
                      5: (None, 104, None), 6: ("sin_matricula", None, None), 7: ("sin_matricula", None, None), 8: ("nota", None, None)}
    once = grade_lists.write_posted_grades(entries, alumnos, asignaturas, matriculas, f"{tmp_path}/once")
    graded = spark.read.parquet(once["matriculas"])
    assert {r.id: r.calificacion for r in graded.collect()} == {
        100: None, 101: Decimal("6.50"), 102: Decimal("9.00"), 103: None, 104: Decimal("0.00"), 105: None}
    again = grade_lists.write_posted_grades(entries, alumnos, asignaturas, graded, f"{tmp_path}/again")
    assert spark.read.parquet(again["matriculas"]).exceptAll(graded).isEmpty()
    assert spark.read.parquet(once["rechazadas"]).count() == 6
