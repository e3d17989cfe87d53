"""Walking reach, placed and duplicate students, renumbered keys and imported drawings."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claustro.functions import geo
from claustro.functions.text import fold_python
from claustro.operators.spatial import points_within
from claustro.plans import campus, catalogue, text_search
from claustro.sources.tables import load

POINTS = "id long, p struct<lon:double,lat:double>"


def all_pairs(left: list, right: list, metres: float) -> dict:
    pairs = [(a, b, p, q) for a, p in left for b, q in right if p and q]
    sides = np.array([(p[0], p[1], q[0], q[1]) for *_, p, q in pairs], float).reshape(-1, 4).T
    return {(a, b): d for (a, b, *_), d in zip(pairs, geo.geodesic_metres(*sides)) if d <= metres}


@pytest.mark.parametrize("centre", [(-3.7, 40.4), (179.9995, 0.0), (10.0, 89.9995), (-180.0, -67.0)])
def test_points_within_matches_all_pairs_also_at_the_poles_and_the_date_line(spark, centre):
    rng = random.Random(1)
    wide = 0.01 / max(0.001, math.cos(math.radians(centre[1])))
    def point():
        lon = centre[0] + rng.uniform(-wide, wide)
        return ((lon + 180) % 360 - 180, min(90.0, centre[1] + rng.uniform(-0.01, 0.01)))
    left, right = [(k, point()) for k in range(150)] + [(900, None)], [(k, point()) for k in range(60)] + [(901, None)]
    near = points_within(spark.createDataFrame(left, POINTS), "p", spark.createDataFrame(right, "other long, q struct<lon:double,lat:double>"), "q", 250.0, "d")
    rows = near.select("id", "other", "d").collect()
    want = all_pairs(left, right, 250.0)
    assert len(rows) == len(want) > 0 and {(r[0], r[1]): pytest.approx(r[2], abs=1e-4) for r in rows} == want


def test_classrooms_within_walk_match_all_pairs(spark, sf001):
    reach = campus.classrooms_within_walk(spark, sf001)
    students = [(r.id, tuple(r.geom)) for r in campus.located_students(spark, sf001).collect()]
    rooms = [(r.id, tuple(r.c)) for r in campus.classrooms(spark, sf001).select("id", geo.centroid("aula").alias("c")).collect()]
    got = {(r.alumno_id, r.asignatura_id): r.distancia_metros for r in reach.collect()}
    assert got.keys() == all_pairs(students, rooms, 249.9).keys() and got
    plan = reach._jdf.queryExecution().optimizedPlan().toString()
    assert "Cartesian" not in plan and "Join Cross" not in plan


@pytest.mark.parametrize("count", [0, 2, 6])
def test_first_students_take_the_positions(spark, count):
    rows = [(k * 10, (1.0, 2.0) if k % 2 else None) for k in range(count, 0, -1)]
    students = spark.createDataFrame(rows, "id long, geom struct<lon:double,lat:double>")
    placed = campus.placed_students(students, campus.FIRST_POSITIONS)
    got = {r.id: (r.geom and tuple(r.geom), r.colocado) for r in placed.collect()}
    first = sorted(k for k, _ in rows)[:4]
    assert got == {k: (campus.FIRST_POSITIONS[first.index(k)], True) if k in first else (g, False) for k, g in rows}
    plan = placed._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_possible_duplicates_match_a_plain_model(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = pq.read_table(f"{data_dir}/alumnos.parquet").to_pylist()
    key = lambda r: " ".join(fold_python(f"{r['nombre']} {r['apellido']}").split())
    names, dates = Counter(map(key, rows)), Counter((key(r), r["fecha_nacimiento"]) for r in rows if r["fecha_nacimiento"])
    want = {(r["id"], key(r), names[key(r)], dates[key(r), r["fecha_nacimiento"]] > 1) for r in rows if names[key(r)] > 1}
    assert {tuple(r) for r in text_search.possible_duplicate_students(spark, data_dir).collect()} == want


def test_keys_change_at_once_and_links_follow(spark):
    tables = {"piezas": spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d")], "part_id long, part_name string"),
              "proveedores": spark.createDataFrame([(7, "v")], "vendor_id long, vendor_name string"),
              "proveedor_piezas": spark.createDataFrame([(7, 1), (8, 2), (7, 99)], "vendor_id long, part_id long"),
              "planos": spark.createDataFrame([(1, "png", b"x"), (3, "png", b"y")], "part_id long, file_extension string, drawing_data binary")}
    changes = lambda *rows: spark.createDataFrame(rows, "old long, new long")
    changed, refused = catalogue.renumbered(tables, changes((1, 11), (2, 3), (3, 20), (4, 20), (50, 60)), changes((7, 70)))
    keys = lambda t, *c: sorted(tuple(r) for r in changed[t].select(*c).collect())
    assert keys("piezas", "part_id", "part_name") == [(2, "b"), (3, "c"), (4, "d"), (11, "a")]
    assert keys("proveedor_piezas", "vendor_id", "part_id") == [(8, 2), (70, 11), (70, 99)]
    assert keys("planos", "part_id") == [(3,), (11,)]
    assert sorted(tuple(r) for r in refused.collect()) == [("piezas", 2, 3), ("piezas", 3, 20), ("piezas", 4, 20)]


def test_drawings_are_imported_and_bad_files_set_aside(spark, sf001, tmp_path):
    parts = load(spark, sf001, "piezas").orderBy("part_id").limit(3)
    ids = [r.part_id for r in parts.collect()]
    folder = tmp_path / "in"
    folder.mkdir()
    files = {f"{ids[0]}.PNG": b"\x00new", f"{ids[1]}.svg": b"s", "999999999999.png": b"u", "plan.png": b"n", f"{ids[2]}.longer": b"e", f"{ids[2]}": b"none"}
    for name, content in files.items():
        (folder / name).write_bytes(content)
    before = spark.createDataFrame([(ids[0], "gif", b"old"), (ids[2], "gif", b"kept")], "part_id long, file_extension string, drawing_data binary")
    paths = catalogue.write_imported_drawings(spark, str(folder), before, parts, str(tmp_path / "out"))
    got = {r.part_id: (r.file_extension, bytes(r.drawing_data)) for r in spark.read.parquet(paths["planos"]).collect()}
    assert got == {ids[0]: ("PNG", b"\x00new"), ids[1]: ("svg", b"s"), ids[2]: ("gif", b"kept")}
    aside = {tuple(r) for r in spark.read.parquet(paths["apartados"]).collect()}
    assert aside == {("999999999999.png", "pieza"), ("plan.png", "nombre"), (f"{ids[2]}.longer", "nombre"), (f"{ids[2]}", "nombre")}


def test_folding_matches_the_unicode_database(spark):
    import unicodedata
    from claustro.functions.text import fold
    known = [chr(c) for c in range(1, 0x110000) if unicodedata.category(chr(c)) not in ("Cs", "Cn", "Co") and (c % 7 == 0 or not 0x3400 <= c <= 0x323AF)]
    rows = spark.createDataFrame([(" ".join(known[k:k + 500]),) for k in range(0, len(known), 500)], "t string").select("t", fold("t").alias("f")).collect()
    assert all(r.f == fold_python(r.t) for r in rows)
    assert spark.range(1).select(fold(F.lit("한국어 각 가"))).first()[0] == fold_python("한국어 각 가")
