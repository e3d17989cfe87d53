"""Spatial pairing operators.

* ``pair_with_small_side``: every row of a large side with every row of a small
  side (the all-pairs distance table). The small side is counted first and only
  broadcast under a row bound; above it the product runs as a partitioned
  cartesian product.
* ``points_in_polygons``: which points lie strictly inside which polygons. Both
  sides are keyed by grid cells of a size that follows the polygon's, equi-joined
  on the cell, bounding-box pruned, then verified exactly. No all-pairs product is formed.
* ``points_within``: pairs of points at most a distance apart, by a grid sized in metres.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claustro.functions import geo

BROADCAST_MAX_ROWS = 100_000
#: Outlines smaller than this, about ten metres, share the finest grid.
SMALLEST_CELL_DEGREES = 0.0001


def pair_with_small_side(big: DataFrame, small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Every big row with every small row. Under the row bound the small side is
    broadcast and the big side is spread over the session's parallelism first,
    since each big row fans out to ``n`` output rows."""
    n = small.count()
    if n <= max_rows:
        parts = big.sparkSession.sparkContext.defaultParallelism
        return big.repartition(parts).crossJoin(F.broadcast(small))
    return big.crossJoin(small)


def points_in_polygons(points: DataFrame, point_col: str, polygons: DataFrame, ring_col: str) -> DataFrame:
    """Rows of points × polygons where the point is strictly inside the ring.

    An outline is keyed in a grid whose cells, a power of two in degrees, are at least
    as large as its bounding box, so it covers four cells at most whatever its size. A
    point is keyed once in every grid in use, of which there are only a few dozen."""
    polys = polygons.withColumn("_box", geo.bbox(ring_col))
    extent = F.greatest(F.col("_box.max_lon") - F.col("_box.min_lon"), F.col("_box.max_lat") - F.col("_box.min_lat"))
    polys = polys.withColumn("_grid", F.ceil(F.log2(F.greatest(extent, F.lit(SMALLEST_CELL_DEGREES)))).cast("int")).where("_grid is not null")
    grids = [r[0] for r in polys.select("_grid").distinct().collect()]

    def cell(x, grid):
        return F.floor(x / F.pow(F.lit(2.0), grid)).cast("bigint")

    for axis, name in (("lon", "_cx"), ("lat", "_cy")):
        polys = polys.withColumn(name, F.explode(F.sequence(cell(F.col(f"_box.min_{axis}"), F.col("_grid")),
                                                            cell(F.col(f"_box.max_{axis}"), F.col("_grid")))))
    p = F.col(point_col)
    pts = points.withColumn("_grid", F.explode(F.array(*[F.lit(g) for g in grids]).cast("array<int>")))
    pts = pts.withColumn("_cx", cell(p["lon"], F.col("_grid"))).withColumn("_cy", cell(p["lat"], F.col("_grid")))
    inside = pts.join(polys, ["_grid", "_cx", "_cy"]).filter(
        (p["lon"] > F.col("_box.min_lon")) & (p["lon"] < F.col("_box.max_lon"))
        & (p["lat"] > F.col("_box.min_lat")) & (p["lat"] < F.col("_box.max_lat"))
        & geo.strictly_inside(ring_col, point_col))
    return inside.drop("_box", "_grid", "_cx", "_cy")


#: Metres of a degree of latitude at the equator, where it is shortest, and of a degree of longitude there.
LATITUDE_METRES, LONGITUDE_METRES = 110_574.0, 111_319.0


def points_within(left: DataFrame, left_point: str, right: DataFrame, right_point: str, metres: float, distance: str) -> DataFrame:
    """Pairs of rows whose points lie at most `metres` apart on the ellipsoid, with that distance.

    Bands of latitude are as high as the distance, and cells within a band at least as
    wide, also at its end nearer to the pole. So a partner is in the same cell or in one of the eight
    around it, where the right side, meant to be the smaller one, is put as well.
    Rows without a point on the globe have no partner."""
    height = metres / LATITUDE_METRES
    on_globe = lambda p: geo.is_located(p) & F.col(p)["lat"].between(-90, 90) & F.col(p)["lon"].between(-540, 540)
    band = lambda p: F.floor((F.col(p)["lat"] + 90) / height)

    def cells(b):
        """How many cells make up a band: the band beyond it is taken into account, so that partners are neighbours there too."""
        farthest = F.least(F.lit(90.0), F.greatest(F.abs((b - 1) * height - 90), F.abs((b + 2) * height - 90)))
        return F.greatest(F.lit(1), F.floor(360 * LONGITUDE_METRES * F.cos(F.radians(farthest)) / metres)).cast("bigint")

    def cell(p, b):
        return F.floor(F.pmod(F.col(p)["lon"] + 180, F.lit(360.0)) / 360 * cells(b))

    left = left.where(on_globe(left_point)).withColumn("_band", band(left_point))
    left = left.withColumn("_cell", F.pmod(cell(left_point, F.col("_band")), cells(F.col("_band"))))
    right = right.where(on_globe(right_point)).withColumn("_band", F.explode(F.sequence(band(right_point) - 1, band(right_point) + 1)))
    around = F.array_distinct(F.transform(F.array(F.lit(-1), F.lit(0), F.lit(1)), lambda k: F.pmod(cell(right_point, F.col("_band")) + k, cells(F.col("_band")))))
    right = right.withColumn("_cell", F.explode(around))
    pairs = left.join(right, ["_band", "_cell"]).drop("_band", "_cell")
    return pairs.withColumn(distance, geo.geodesic_distance(left_point, right_point)).where(F.col(distance) <= metres)
