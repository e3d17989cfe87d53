"""Geodesic distance, containment, centroids and the text forms of geometry."""

from __future__ import annotations

import json
import math
import re
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claustro.functions import geo
from claustro.operators.spatial import points_in_polygons
from claustro.plans import campus


def test_distances_match_golden_values(spark):
    # student points and classroom centres from the campus example (metres rounded to 0.1)
    cases = [((-4.0060, 40.4515), (-4.0050, 40.4512), 91.1), ((-4.0030, 40.4525), (-4.0035, 40.4518), 88.5),
             ((-4.0055, 40.4495), (-4.0065, 40.4505), 139.7), ((-4.0043, 40.4508), (-4.0050, 40.4512), 74.2),
             ((-4.0030, 40.4525), (-4.0065, 40.4505), 370.8), ((1.0, 1.0), (1.0, 1.0), 0.0)]
    df = spark.createDataFrame([(a[0], a[1], b[0], b[1]) for a, b, _ in cases], "x1 double, y1 double, x2 double, y2 double")
    got = df.select(F.round(geo.geodesic_distance(geo.point("x1", "y1"), geo.point("x2", "y2")), 1).alias("d")).collect()
    assert [r.d for r in got] == [c[2] for c in cases]


def test_distance_null_for_missing_point(spark):
    df = spark.createDataFrame([(None, 1.0, 2.0, 3.0), (1.0, None, 2.0, 3.0)], "x1 double, y1 double, x2 double, y2 double")
    got = df.select(geo.geodesic_distance(geo.point("x1", "y1"), geo.point("x2", "y2")).alias("d")).collect()
    assert [r.d for r in got] == [None, None]


def test_nearly_antipodal_points_have_a_distance():
    # published lengths of geodesics that run almost half way round
    ends = np.array([(0.0, 0.0, 180.0, 0.0), (0.0, 0.0, 179.5, 0.5)]).T
    assert geo.geodesic_metres(*ends) == pytest.approx([20003931.4586, 19936288.579], abs=0.01)


def test_outlines_of_any_size_find_their_points(spark):
    def box(x, y, size):
        return [(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]

    boxes = [("room", box(1.0, 1.0, 0.0005)), ("country", box(-20.0, -20.0, 40.0)), ("flat", [(1.0, 1.0), (1.0, 1.0)]), ("none", None)]
    outlines = spark.createDataFrame(boxes, "name string, ring array<struct<lon double, lat double>>")
    points = spark.createDataFrame([(1, (1.0002, 1.0002)), (2, (-19.0, 19.0)), (3, (30.0, 0.0)), (4, None)], "id int, p struct<lon double, lat double>")
    got = {(r.id, r.name) for r in points_in_polygons(points, "p", outlines, "ring").collect()}
    assert got == {(1, "room"), (1, "country"), (2, "country")}


def _inside_exact(ring, px, py) -> bool:
    px, py = Fraction(px), Fraction(py)
    odd = False
    for i in range(len(ring)):
        a, b = ring[i], ring[(i + 1) % len(ring)]
        xa, ya, xb, yb = (Fraction(v) for v in (a["lon"], a["lat"], b["lon"], b["lat"]))
        cross = (xb - xa) * (py - ya) - (yb - ya) * (px - xa)
        if cross == 0 and min(xa, xb) <= px <= max(xa, xb) and min(ya, yb) <= py <= max(ya, yb):
            return False
        if (ya > py) != (yb > py) and px < (xb - xa) * (py - ya) / (yb - ya) + xa:
            odd = not odd
    return odd


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_inside_equals_exact_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pts = [r for r in pq.read_table(f"{data_dir}/alumnos.parquet").to_pylist()
           if r["geom"] and r["geom"]["lon"] is not None and r["geom"]["lat"] is not None]
    rooms = [r for r in pq.read_table(f"{data_dir}/asignaturas.parquet").to_pylist() if r["aula"]]
    exp = {(p["id"], s["id"]) for p in pts for s in rooms if _inside_exact(s["aula"], p["geom"]["lon"], p["geom"]["lat"])}
    got = {(r.alumno_id, r.asignatura_id) for r in campus.students_inside_classrooms(spark, data_dir).collect()}
    assert got == exp


def test_boundary_points_are_not_inside(spark):
    ring = [(0.0, 0.0), (2.0, 0.0), (2.0, 1.0), (0.0, 1.0), (0.0, 0.0)]
    pts = [(1.0, 0.5, True), (0.0, 0.0, False), (1.0, 0.0, False), (2.0, 0.5, False), (3.0, 0.5, False)]
    df = spark.createDataFrame([(x, y) for x, y, _ in pts], "x double, y double").withColumn(
        "ring", F.array(*[F.struct(F.lit(a).alias("lon"), F.lit(b).alias("lat")) for a, b in ring]))
    got = [r.i for r in df.select(geo.strictly_inside("ring", geo.point("x", "y")).alias("i")).collect()]
    assert got == [p[2] for p in pts]


def test_centroid_of_box_and_triangle(spark):
    df = spark.createDataFrame([(1,)], "k int").select(
        F.array(*[F.struct(F.lit(a).alias("lon"), F.lit(b).alias("lat")) for a, b in
                  [(0.0, 0.0), (4.0, 0.0), (4.0, 2.0), (0.0, 2.0), (0.0, 0.0)]]).alias("box"),
        F.array(*[F.struct(F.lit(a).alias("lon"), F.lit(b).alias("lat")) for a, b in
                  [(0.0, 0.0), (3.0, 0.0), (0.0, 3.0), (0.0, 0.0)]]).alias("tri"))
    r = df.select(geo.centroid("box").alias("b"), geo.centroid("tri").alias("t")).first()
    assert (r.b.lon, r.b.lat) == pytest.approx((2.0, 1.0))
    assert (r.t.lon, r.t.lat) == pytest.approx((1.0, 1.0))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_wkt_round_trip_is_exact(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    shapes = campus.classroom_shapes(spark, data_dir)
    back = campus.parse_outlines(shapes.select("id", "wkt")).alias("b")
    rooms = campus.classrooms(spark, data_dir).alias("r")
    joined = back.join(rooms, "id")
    assert joined.count() == rooms.count()
    assert joined.filter(F.col("b.aula") != F.col("r.aula")).count() == 0
    for r in shapes.collect():
        assert r.wkt.startswith("POLYGON((") and ", " not in r.wkt


def test_wkt_parser_accepts_spaces_after_commas(spark):
    df = spark.createDataFrame([(1, "POLYGON((-3.7215 40.43, -3.72 40.43,-3.72 40.431, -3.7215 40.43))")], "id bigint, wkt string")
    ring = campus.parse_outlines(df).first().aula
    assert [(p.lon, p.lat) for p in ring] == [(-3.7215, 40.43), (-3.72, 40.43), (-3.72, 40.431), (-3.7215, 40.43)]


def test_geojson_forms(spark, sf001):
    rows = campus.located_entities_geojson(spark, sf001).collect()
    kinds = {r.tipo for r in rows}
    assert kinds <= {"alumno", "aula"}
    for r in rows:
        g = json.loads(r.geojson)
        assert g["type"] == ("Point" if r.tipo == "alumno" else "Polygon")
        assert (r.codigo is None) == (r.tipo == "alumno")
    travel = campus.travel_to_classroom(spark, sf001).collect()
    for r in travel:
        line = json.loads(r.ruta_geojson)
        assert line["type"] == "LineString" and len(line["coordinates"]) == 2
        assert r.minutos_andando == round(r.distancia_metros / 83.3)


def test_walking_minutes_follow_distances(spark, sf001):
    d = {(r.alumno_id, r.asignatura_id): r.distancia_metros for r in campus.student_classroom_distances(spark, sf001).collect()}
    w = {(r.alumno_id, r.asignatura_id): r.minutos for r in campus.walking_minutes(spark, sf001).collect()}
    assert d.keys() == w.keys()
    for k, m in w.items():
        assert m == round(d[k] / 83.3)


def test_short_distances_equal_the_iteration(spark):
    """Also across the date line and near a pole."""
    starts = [(-3.7, 40.4), (179.99, -17.0), (20.0, 89.95), (0.0, 0.0)]
    rows = [((lon, lat), (lon + dx, lat + dy)) for lon, lat in starts for dx in (0.0, 0.0001, 0.03) for dy in (0.0, -0.0002, 0.04)]
    df = spark.createDataFrame(rows, "p struct<lon:double,lat:double>, q struct<lon:double,lat:double>")
    for r in df.select(geo.near_distance(geo.space_point("p"), geo.space_point("q")).alias("near"), geo.geodesic_distance("p", "q").alias("exact")).collect():
        assert r.exact < geo.NEAR_METRES and abs(r.near - r.exact) < 1e-4


@pytest.fixture
def scattered(spark, tmp_path) -> str:
    """Students and classrooms made up for these tests: on one campus, far away, off the globe and without a centre."""
    square = lambda lon, lat: [(lon, lat), (lon + 0.001, lat), (lon + 0.001, lat + 0.001), (lon, lat + 0.001), (lon, lat)]
    rooms = [(1, "A", square(-3.72, 40.43)), (2, None, square(-3.70, 40.44)), (3, "C", square(-3.72, 40.43)), (4, "D", None)]
    odd_rooms = [(5, "E", square(2.1, 41.4)), (6, "F", []), (7, "G", square(-3.7, 95.0))]
    students = [(1, (-3.71, 40.435)), (2, (-3.71, 40.435)), (3, (-3.5, 40.6)), (4, (176.3, -40.4)), (5, (-3.7, 91.0)), (6, None), (7, (None, 40.4)), (8, (math.nan, 40.4))]
    for name, rows in (("campus", rooms), ("odd", rooms + odd_rooms), ("empty", rooms[3:])):
        spark.createDataFrame(rows, "id bigint, codigo string, aula array<struct<lon:double,lat:double>>").write.parquet(f"{tmp_path}/{name}/asignaturas.parquet")
        spark.createDataFrame(students, "id bigint, geom struct<lon:double,lat:double>").write.parquet(f"{tmp_path}/{name}/alumnos.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("folder,pairs", [("campus", 6 * 3), ("odd", 6 * 6), ("empty", 0)])
def test_every_pair_has_the_distance_of_the_iteration(spark, scattered, folder, pairs):
    data_dir = f"{scattered}/{folder}"
    students = campus.located_students(spark, data_dir).select(F.col("id").alias("alumno_id"), "geom")
    rooms = campus.classrooms(spark, data_dir).select(F.col("id").alias("asignatura_id"), "codigo", geo.centroid("aula").alias("centro"))
    exact = students.crossJoin(rooms).select("alumno_id", "asignatura_id", "codigo", F.round(geo.geodesic_distance("geom", "centro"), 1).alias("distancia_metros"))
    got = campus.student_classroom_distances(spark, data_dir).collect()
    assert len(got) == pairs and sorted(got, key=lambda r: r[:2]) == sorted(exact.collect(), key=lambda r: r[:2])


@pytest.mark.parametrize("job", [campus.student_classroom_distances, campus.walking_minutes])
def test_pairs_are_told_apart_by_plain_columns(spark, scattered, job):
    """What a join tests for every pair has no roots and reads no structs."""
    plan = job(spark, f"{scattered}/odd")._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.split("\n") if "Join Cross" in line]
    assert len(joins) == 2 and not any("SQRT" in line or re.search(r"#\d+\.", line) for line in joins)
