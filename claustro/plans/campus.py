"""Campus geometry: distances, walking times, containment, routes and map
layers for located students and classroom outlines.

Classrooms are subject outlines (a catalogue table). All-pairs jobs pair every
located student with every classroom, so the output itself is the product; the
classroom side is broadcast only after its row count is checked. The containment
job instead joins on grid cells of the classroom bounding boxes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claustro.functions import geo, labels
from claustro.functions.text import full_name
from claustro.operators.paging import attach_by_rank
from claustro.operators.spatial import pair_with_small_side, points_in_polygons, points_within
from claustro.sources.tables import load, save_snapshot


def located_students(spark: SparkSession, data_dir: str) -> DataFrame:
    a = load(spark, data_dir, "alumnos")
    return a.filter(geo.is_located("geom"))


def classrooms(spark: SparkSession, data_dir: str) -> DataFrame:
    s = load(spark, data_dir, "asignaturas")
    return s.filter(F.col("aula").isNotNull())


def _distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairs with their distance. Most lie on one campus, where a short formula is exact enough; only pairs
    farther apart need the iteration on the ellipsoid.

    Coordinates are plain columns when rows are paired: reading them out of a struct would cost more than the formula."""
    st = located_students(spark, data_dir).select(F.col("id").alias("alumno_id"), "geom", geo.space_point("geom").alias("_p"))
    rooms = classrooms(spark, data_dir).select(F.col("id").alias("asignatura_id"), "codigo", geo.centroid("aula").alias("centro"))
    flat = lambda c: [F.col(c)[k].alias(c + k) for k in "xyz"]
    pairs = pair_with_small_side(st.select("*", *flat("_p")), rooms.withColumn("_q", geo.space_point("centro")).select("*", *flat("_q")))
    p, q = (F.struct(*[F.col(c + k).alias(k) for k in "xyz"]) for c in ("_p", "_q"))
    near = geo.is_near(p, q)
    cols = ["alumno_id", "asignatura_id", "codigo"]
    return (pairs.where(near).select(*cols, (F.floor(geo.near_distance(p, q) * 10 + 0.5) / 10).alias("distancia_metros"))
            .unionByName(pairs.where(~near).select(*cols, F.round(geo.geodesic_distance("geom", "centro"), 1).alias("distancia_metros"))))


def student_classroom_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    return _distances(spark, data_dir).select("alumno_id", "asignatura_id", "codigo", "distancia_metros")


def walking_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _distances(spark, data_dir).select("alumno_id", "asignatura_id",
                                              labels.walk_minutes("distancia_metros").alias("minutos"))


def classrooms_within_walk(spark: SparkSession, data_dir: str, minutes: float = 3.0) -> DataFrame:
    """For every located student the classrooms whose centre is at most so many minutes' walk away."""
    students = located_students(spark, data_dir).select(F.col("id").alias("alumno_id"), "geom")
    rooms = classrooms(spark, data_dir).select(F.col("id").alias("asignatura_id"), "codigo", geo.centroid("aula").alias("centro"))
    near = points_within(students, "geom", rooms, "centro", minutes * labels.WALK_METRES_PER_MINUTE, "distancia_metros")
    return near.select("alumno_id", "asignatura_id", "codigo", "distancia_metros")


#: Places on the campus map, as longitude and latitude, that the first students take when the map is loaded.
FIRST_POSITIONS = [(-3.7200, 40.4350), (-3.7150, 40.4400), (-3.7100, 40.4425), (-3.7050, 40.4460)]


def placed_students(alumnos: DataFrame, positions: list[tuple[float, float]]) -> DataFrame:
    """Students with the positions given to the first of them by id, and whether each took one."""
    places = alumnos.sparkSession.createDataFrame([(k + 1, p, True) for k, p in enumerate(positions)],
                                                  "place int, geom struct<lon:double,lat:double>, colocado boolean")
    return attach_by_rank(alumnos.withColumn("colocado", F.lit(False)), [F.col("id")], places, "place", ["geom", "colocado"])


def place_first_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return placed_students(load(spark, data_dir, "alumnos"), FIRST_POSITIONS).select("id", "geom", "colocado")


def write_placed_students(spark: SparkSession, data_dir: str, out_path: str) -> str:
    """Write the student table with the new positions."""
    return save_snapshot(placed_students(load(spark, data_dir, "alumnos"), FIRST_POSITIONS).drop("colocado"), out_path)


def students_inside_classrooms(spark: SparkSession, data_dir: str) -> DataFrame:
    st = located_students(spark, data_dir).select(F.col("id").alias("alumno_id"), "geom")
    rooms = classrooms(spark, data_dir).select(F.col("id").alias("asignatura_id"), "codigo", "aula")
    return points_in_polygons(st, "geom", rooms, "aula").select("alumno_id", "asignatura_id", "codigo")


def travel_to_classroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each requested (student, subject) pair with a located student and a
    classroom: distance to the classroom centre, walking minutes, whether the
    student is already inside, and the route as a GeoJSON line."""
    req = (load(spark, data_dir, "solicitudes").select("alumno_id", "asignatura_id")
           .filter(F.col("alumno_id").isNotNull() & F.col("asignatura_id").isNotNull()).distinct())
    st = located_students(spark, data_dir).select(
        F.col("id").alias("_aid"), full_name("nombre", "apellido").alias("alumno_nombre"), "geom")
    rooms = classrooms(spark, data_dir).select(
        F.col("id").alias("_sid"), F.col("nombre").alias("asignatura_nombre"), F.col("codigo").alias("asignatura_codigo"),
        "aula", geo.centroid("aula").alias("centro"))
    rows = (req.join(st, req["alumno_id"] == st["_aid"]).join(rooms, req["asignatura_id"] == rooms["_sid"]))
    dist = F.round(geo.geodesic_distance("geom", "centro"), 1)
    return rows.select(
        "alumno_id", "asignatura_id", "alumno_nombre", "asignatura_nombre", "asignatura_codigo",
        dist.alias("distancia_metros"), geo.strictly_inside("aula", "geom").alias("ya_llego"),
        labels.walk_minutes(dist).alias("minutos_andando"), geo.line_geojson("geom", "centro").alias("ruta_geojson"))


def located_entities_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    st = located_students(spark, data_dir).select(
        F.lit("alumno").alias("tipo"), "id", full_name("nombre", "apellido").alias("nombre"),
        F.lit(None).cast("string").alias("codigo"), geo.point_geojson("geom").alias("geojson"))
    rooms = classrooms(spark, data_dir).select(
        F.lit("aula").alias("tipo"), "id", "nombre", "codigo", geo.polygon_geojson("aula").alias("geojson"))
    return st.unionByName(rooms)


def classroom_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    rooms = classrooms(spark, data_dir)
    c = geo.centroid("aula")
    return rooms.select("id", "codigo", geo.ring_wkt("aula").alias("wkt"),
                        c["lon"].alias("centroide_lon"), c["lat"].alias("centroide_lat"))


def parse_outlines(texts: DataFrame, text_col: str = "wkt") -> DataFrame:
    """Classroom outlines given as polygon well-known text, read into rings."""
    return texts.select("id", geo.parse_polygon_wkt(text_col).alias("aula"))
