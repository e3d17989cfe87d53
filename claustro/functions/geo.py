"""Planar and geodesic geometry on WGS84 degrees. Planar work (centroids,
containment, text and GeoJSON forms) is native Column expressions; the
ellipsoidal distance iterates per pair and runs vectorised on Arrow batches.

Points are struct<lon, lat>; classroom outlines are closed rings
array<struct<lon, lat>> (first point repeated last)."""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 ellipsoid.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = WGS84_A * (1 - WGS84_F)
VINCENTY_MAX_ITERATIONS = 200


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def point(lon, lat) -> Column:
    return F.struct(_col(lon).cast("double").alias("lon"), _col(lat).cast("double").alias("lat"))


def is_located(p) -> Column:
    p = _col(p)
    return p.isNotNull() & p["lon"].isNotNull() & p["lat"].isNotNull()


def _edges(ring: Column):
    """Index sequence 0..n-1 over the edges (i, (i+1) mod n) of a ring."""
    n = F.size(ring)
    return F.sequence(F.lit(0), n - 1), n


def _vertex(ring: Column, i: Column) -> Column:
    return F.element_at(ring, i + 1)


def centroid(ring) -> Column:
    """Area-weighted planar centroid (shoelace), computed relative to the first
    vertex for precision; the mean vertex when the area is zero."""
    r = _col(ring)
    idx, n = _edges(r)
    x0 = _vertex(r, F.lit(0))["lon"]
    y0 = _vertex(r, F.lit(0))["lat"]

    def step(acc, i):
        a = _vertex(r, i)
        b = _vertex(r, F.pmod(i + 1, n))
        xa, ya = a["lon"] - x0, a["lat"] - y0
        xb, yb = b["lon"] - x0, b["lat"] - y0
        cross = xa * yb - xb * ya
        return F.struct(
            (acc["a2"] + cross).alias("a2"),
            (acc["cx"] + (xa + xb) * cross).alias("cx"),
            (acc["cy"] + (ya + yb) * cross).alias("cy"),
            (acc["sx"] + xa).alias("sx"),
            (acc["sy"] + ya).alias("sy"),
        )

    zero = F.lit(0.0)
    init = F.struct(zero.alias("a2"), zero.alias("cx"), zero.alias("cy"), zero.alias("sx"), zero.alias("sy"))

    def finish(acc):
        closed = (_vertex(r, F.lit(0)) == _vertex(r, n - 1)) & (n > 1)
        m = F.when(closed, n - 1).otherwise(n).cast("double")
        last_x = F.when(closed, _vertex(r, n - 1)["lon"] - x0).otherwise(F.lit(0.0))
        last_y = F.when(closed, _vertex(r, n - 1)["lat"] - y0).otherwise(F.lit(0.0))
        flat = acc["a2"] == 0
        cx = F.when(flat, (acc["sx"] - last_x) / m).otherwise(acc["cx"] / (acc["a2"] * 3))
        cy = F.when(flat, (acc["sy"] - last_y) / m).otherwise(acc["cy"] / (acc["a2"] * 3))
        return F.struct((cx + x0).alias("lon"), (cy + y0).alias("lat"))

    return F.when(r.isNotNull() & (F.size(r) > 0), F.aggregate(idx, init, step, finish))


def _vincenty_metres(lon1, lat1, lon2, lat2, max_iter: int = VINCENTY_MAX_ITERATIONS):
    """Vincenty's inverse formula on numpy arrays (degrees in, metres out);
    iterates each pair until lambda changes by less than 1e-12 rad. Pairs that do
    not converge (nearly antipodal) and null inputs give NaN."""
    import numpy as np

    f, a, b = WGS84_F, WGS84_A, WGS84_B
    L = np.radians(lon2 - lon1)
    u1 = np.arctan((1 - f) * np.tan(np.radians(lat1)))
    u2 = np.arctan((1 - f) * np.tan(np.radians(lat2)))
    su1, cu1, su2, cu2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)
    lam = L.copy()
    active = np.isfinite(lam)
    converged = np.zeros_like(active)
    with np.errstate(invalid="ignore", divide="ignore"):
        for _ in range(max_iter):
            sl, cl = np.sin(lam), np.cos(lam)
            ss = np.sqrt((cu2 * sl) ** 2 + (cu1 * su2 - su1 * cu2 * cl) ** 2)
            cs = su1 * su2 + cu1 * cu2 * cl
            sig = np.arctan2(ss, cs)
            sa = np.where(ss == 0, 0.0, cu1 * cu2 * sl / ss)
            c2a = 1 - sa * sa
            c2sm = np.where(c2a == 0, 0.0, cs - 2 * su1 * su2 / c2a)
            C = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
            new = L + (1 - C) * f * sa * (sig + C * ss * (c2sm + C * cs * (-1 + 2 * c2sm * c2sm)))
            step = np.abs(new - lam)
            lam = np.where(active & ~converged, new, lam)
            converged |= active & (step < 1e-12)
            if converged[active].all():
                break
        sl, cl = np.sin(lam), np.cos(lam)
        ss = np.sqrt((cu2 * sl) ** 2 + (cu1 * su2 - su1 * cu2 * cl) ** 2)
        cs = su1 * su2 + cu1 * cu2 * cl
        sig = np.arctan2(ss, cs)
        sa = np.where(ss == 0, 0.0, cu1 * cu2 * sl / ss)
        c2a = 1 - sa * sa
        c2sm = np.where(c2a == 0, 0.0, cs - 2 * su1 * su2 / c2a)
        usq = c2a * (a * a - b * b) / (b * b)
        A = 1 + usq / 16384 * (4096 + usq * (-768 + usq * (320 - 175 * usq)))
        B = usq / 1024 * (256 + usq * (-128 + usq * (74 - 47 * usq)))
        dsig = B * ss * (c2sm + B / 4 * (cs * (-1 + 2 * c2sm * c2sm) - B / 6 * c2sm * (-3 + 4 * ss * ss) * (-3 + 4 * c2sm * c2sm)))
        dist = np.where(ss == 0, 0.0, b * A * (sig - dsig))
    return np.where(active & converged, dist, np.nan)


def _antipodal_metres(lon1, lat1, lon2, lat2):
    """Distance of nearly antipodal pairs, where the iteration above does not converge.

    Every path to the far side crosses the circle of points 90 degrees from the start,
    and both halves converge; so the distance is the shortest way through that circle,
    found on a grid of bearings and refined around the best one."""
    start, north = np.radians(lat1)[:, None], np.radians(lon1)[:, None]

    def through(bearing):
        lat = np.arcsin(np.clip(np.cos(start) * np.cos(bearing), -1, 1))
        lon = north + np.arctan2(np.sin(bearing) * np.cos(start), -np.sin(start) * np.sin(lat))
        there = [np.broadcast_to(x[:, None], bearing.shape) for x in (lon1, lat1, lon2, lat2)]
        lon, lat = np.degrees(lon), np.degrees(lat)
        return _vincenty_metres(there[0], there[1], lon, lat) + _vincenty_metres(lon, lat, there[2], there[3])

    best, step = np.zeros((len(lon1), 1)), np.pi / 36
    offsets = np.arange(-36, 37)[None, :]
    while True:
        bearings = best + offsets * step
        metres = np.nan_to_num(through(bearings), nan=np.inf)
        at = np.argmin(metres, axis=1)[:, None]
        if step < 1e-7:
            return np.take_along_axis(metres, at, 1)[:, 0]
        best, step = np.take_along_axis(bearings, at, 1), step / 12


def geodesic_metres(lon1, lat1, lon2, lat2):
    """Metres between points given in degrees as numpy arrays; NaN where an input is not finite."""
    metres = _vincenty_metres(lon1, lat1, lon2, lat2)
    far = np.isnan(metres) & np.isfinite(lon1 + lat1 + lon2 + lat2)
    if far.any():
        metres[far] = _antipodal_metres(lon1[far], lat1[far], lon2[far], lat2[far])
    return np.where(np.isinf(metres), np.nan, metres)


def _geodesic_batch(lon1: pd.Series, lat1: pd.Series, lon2: pd.Series, lat2: pd.Series) -> pd.Series:
    out = geodesic_metres(*[x.to_numpy(dtype="float64", na_value=np.nan) for x in (lon1, lat1, lon2, lat2)])
    return pd.Series(out).where(~np.isnan(out), None)


@functools.lru_cache(maxsize=1)
def _geodesic_udf():
    return F.pandas_udf(_geodesic_batch, "double")


def geodesic_distance(p, q) -> Column:
    """Distance in metres on the WGS84 ellipsoid between two points (Vincenty's
    inverse formula, vectorised over Arrow batches); null when a point is not
    located."""
    p, q = _col(p), _col(q)
    d = _geodesic_udf()(p["lon"], p["lat"], q["lon"], q["lat"])
    return F.when(is_located(p) & is_located(q), d)


#: Up to this length the straight line and the mean curvature give the distance on the ellipsoid to less than 0.1 mm.
NEAR_METRES, MEAN_RADIUS = 10_000.0, 6_371_000.0


def space_point(p) -> Column:
    """A point of the surface in metres from the centre of the ellipsoid; null when it is not on the globe."""
    lon, lat = F.radians(_col(p)["lon"]), F.radians(_col(p)["lat"])
    flat = (1 - WGS84_F) ** 2
    n = F.lit(WGS84_A) / F.sqrt(1 - F.lit(1 - flat) * F.sin(lat) * F.sin(lat))
    place = F.struct((n * F.cos(lat) * F.cos(lon)).alias("x"), (n * F.cos(lat) * F.sin(lon)).alias("y"), (n * F.lit(flat) * F.sin(lat)).alias("z"))
    return F.when(_col(p)["lat"].between(-90, 90), place)


def _squared_line(p, q) -> Column:
    x, y, z = (_col(p)[k] - _col(q)[k] for k in "xyz")
    return x * x + y * y + z * z


def is_near(p, q) -> Column:
    """Whether `near_distance` holds for two points given by `space_point`; false when one of them is missing.

    Joins test this for every pair of rows, so it takes no root."""
    return F.coalesce(_squared_line(p, q) <= NEAR_METRES ** 2, F.lit(False))


def near_distance(p, q) -> Column:
    """Distance in metres between two points given by `space_point`, to be used where `is_near`."""
    line = F.sqrt(_squared_line(p, q))
    return line * (1 + line * line / F.lit(24 * MEAN_RADIUS ** 2))


def strictly_inside(ring, p) -> Column:
    """True when the point is in the interior of the ring (plane polygon in
    degrees); a point on an edge or a vertex is not inside."""
    r, p = _col(ring), _col(p)
    idx, n = _edges(r)
    px, py = p["lon"], p["lat"]

    def step(acc, i):
        a = _vertex(r, i)
        b = _vertex(r, F.pmod(i + 1, n))
        xa, ya, xb, yb = a["lon"], a["lat"], b["lon"], b["lat"]
        cross = (xb - xa) * (py - ya) - (yb - ya) * (px - xa)
        on_seg = ((cross == 0) & (px >= F.least(xa, xb)) & (px <= F.greatest(xa, xb))
                  & (py >= F.least(ya, yb)) & (py <= F.greatest(ya, yb)))
        crosses = ((ya > py) != (yb > py)) & (px < (xb - xa) * (py - ya) / (yb - ya) + xa)
        return F.struct(
            (acc["edge"] | on_seg).alias("edge"),
            (acc["odd"] != crosses).alias("odd"),
        )

    init = F.struct(F.lit(False).alias("edge"), F.lit(False).alias("odd"))
    return F.aggregate(idx, init, step, lambda acc: ~acc["edge"] & acc["odd"])


def number_text(x) -> Column:
    """Shortest decimal text that reads back as the same double."""
    return _col(x).cast("string")


def ring_wkt(ring) -> Column:
    pts = F.transform(_col(ring), lambda pt: F.concat(number_text(pt["lon"]), F.lit(" "), number_text(pt["lat"])))
    return F.concat(F.lit("POLYGON(("), F.array_join(pts, ","), F.lit("))"))


def parse_polygon_wkt(text) -> Column:
    """'POLYGON((lon lat, lon lat, ...))' to a ring, in text order."""
    inner = F.regexp_extract(_col(text), r"(?i)^\s*POLYGON\s*\(\(\s*(.*?)\s*\)\)\s*$", 1)
    pairs = F.split(inner, r"\s*,\s*")
    return F.transform(pairs, lambda s: F.struct(
        F.split(F.trim(s), r"\s+")[0].cast("double").alias("lon"),
        F.split(F.trim(s), r"\s+")[1].cast("double").alias("lat"),
    ))


def point_geojson(p) -> Column:
    p = _col(p)
    return F.to_json(F.struct(F.lit("Point").alias("type"), F.array(p["lon"], p["lat"]).alias("coordinates")))


def polygon_geojson(ring) -> Column:
    coords = F.array(F.transform(_col(ring), lambda pt: F.array(pt["lon"], pt["lat"])))
    return F.to_json(F.struct(F.lit("Polygon").alias("type"), coords.alias("coordinates")))


def line_geojson(p, q) -> Column:
    p, q = _col(p), _col(q)
    coords = F.array(F.array(p["lon"], p["lat"]), F.array(q["lon"], q["lat"]))
    return F.to_json(F.struct(F.lit("LineString").alias("type"), coords.alias("coordinates")))


def bbox(ring) -> Column:
    r = _col(ring)
    return F.struct(
        F.array_min(F.transform(r, lambda pt: pt["lon"])).alias("min_lon"),
        F.array_max(F.transform(r, lambda pt: pt["lon"])).alias("max_lon"),
        F.array_min(F.transform(r, lambda pt: pt["lat"])).alias("min_lat"),
        F.array_max(F.transform(r, lambda pt: pt["lat"])).alias("max_lat"),
    )
