"""Compare a Spark result with reference SQL run by DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

TABLES = ["profesores", "asignaturas", "alumnos", "matriculas", "solicitudes", "cambios_alumnos",
          "auditoria", "proveedores", "piezas", "proveedor_piezas", "planos", "supplier", "part", "lineitem"]


def _norm(v, places=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def duckdb_rows(sql: str, data_dir: str):
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same_rows(df, sql: str, data_dir: str, places: int = 6):
    """Spark rows equal DuckDB rows as multisets, by column order."""
    cols, ref = duckdb_rows(sql, data_dir)
    got = [tuple(r) for r in df.collect()]
    assert len(df.columns) == len(cols), (df.columns, cols)
    g = sorted((tuple(_norm(v, places) for v in r) for r in got), key=_key)
    e = sorted((tuple(_norm(v, places) for v in r) for r in ref), key=_key)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for a, b in zip(g, e):
        assert a == b, f"{a} != {b}"
