"""Another system's suppliers, parts and deliveries, taken into the vendor and part catalogue under new keys.

Order of the new keys: the other system's own. Its tables are supplier (s_suppkey, s_name), part
(p_partkey, p_name) and lineitem, whose rows are deliveries of a part by a supplier and repeat the pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claustro.operators.paging import positions
from claustro.sources.tables import load_tables, save_snapshot, table_path

#: Characters that the catalogue's name columns hold.
NAME_LENGTH = 255


def valid_name(name: str):
    return F.coalesce(F.length(name) <= NAME_LENGTH, F.lit(False))


def with_new_keys(rows: DataFrame, source_key: str, name: str, existing: DataFrame, key: str) -> DataFrame:
    """Rows with a valid name under keys that go on from the largest existing one: (key, source_key, nombre)."""
    numbered = positions(rows.where(valid_name(name)).select(source_key, F.col(name).alias("nombre")), [F.col(source_key)], "_position", kind="bigint")
    last = existing.select(F.coalesce(F.max(key), F.lit(0))).scalar()
    return numbered.select((last + F.col("_position")).alias(key), source_key, "nombre")


def imported_catalogue(supplier: DataFrame, part: DataFrame, lineitem: DataFrame, proveedores: DataFrame, piezas: DataFrame) -> dict[str, DataFrame]:
    """The new vendors, parts and links, each with the keys they come from.

    Deliveries are reduced to their distinct pairs before anything is joined, so a pair
    that is delivered very often is one row per task from then on."""
    vendors = with_new_keys(supplier, "s_suppkey", "s_name", proveedores, "vendor_id")
    parts = with_new_keys(part, "p_partkey", "p_name", piezas, "part_id")
    pairs = lineitem.select(F.col("l_suppkey").alias("s_suppkey"), F.col("l_partkey").alias("p_partkey")).distinct()
    links = pairs.join(vendors.drop("nombre"), "s_suppkey").join(parts.drop("nombre"), "p_partkey")
    return {"proveedores": vendors, "piezas": parts, "proveedor_piezas": links}


def _source_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [spark.read.parquet(table_path(data_dir, t)) for t in ("supplier", "part", "lineitem")]


def import_supplier_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per new vendor, part and link; columns that a table lacks are null."""
    new = imported_catalogue(*_source_tables(spark, data_dir), *load_tables(spark, data_dir, "proveedores", "piezas"))
    columns = {"vendor_id": "bigint", "part_id": "bigint", "s_suppkey": "bigint", "p_partkey": "bigint", "nombre": "string"}
    reports = [df.select(F.lit(table).alias("tabla"), *[(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in columns.items()])
               for table, df in new.items()]
    return reports[0].unionByName(reports[1]).unionByName(reports[2])


def write_supplier_import(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the vendor, part and link tables with the new rows, and the suppliers and parts set aside for their names (tabla, clave, nombre)."""
    supplier, part, lineitem = _source_tables(spark, data_dir)
    proveedores, piezas, links = load_tables(spark, data_dir, "proveedores", "piezas", "proveedor_piezas")
    new = imported_catalogue(supplier, part, lineitem, proveedores, piezas)
    aside = [rows.where(~valid_name(name)).select(F.lit(table).alias("tabla"), F.col(key).alias("clave"), F.col(name).alias("nombre"))
             for table, rows, key, name in (("proveedores", supplier, "s_suppkey", "s_name"), ("piezas", part, "p_partkey", "p_name"))]
    return {
        "proveedores": save_snapshot(proveedores.union(new["proveedores"].select("vendor_id", "nombre")), f"{out_dir}/proveedores"),
        "piezas": save_snapshot(piezas.union(new["piezas"].select("part_id", "nombre")), f"{out_dir}/piezas"),
        "proveedor_piezas": save_snapshot(links.unionByName(new["proveedor_piezas"].select("vendor_id", "part_id")), f"{out_dir}/proveedor_piezas"),
        "apartados": save_snapshot(aside[0].union(aside[1]), f"{out_dir}/apartados"),
    }


IMPORT_SUPPLIER_CATALOGUE_SQL = """
WITH v AS (SELECT (SELECT coalesce(max(vendor_id), 0) FROM proveedores) + row_number() OVER (ORDER BY s_suppkey) AS vendor_id, s_suppkey, s_name
           FROM supplier WHERE length(s_name) <= 255),
p AS (SELECT (SELECT coalesce(max(part_id), 0) FROM piezas) + row_number() OVER (ORDER BY p_partkey) AS part_id, p_partkey, p_name
      FROM part WHERE length(p_name) <= 255)
SELECT 'proveedores' AS tabla, vendor_id, NULL::BIGINT AS part_id, s_suppkey, NULL::BIGINT AS p_partkey, s_name AS nombre FROM v
UNION ALL SELECT 'piezas', NULL, part_id, NULL, p_partkey, p_name FROM p
UNION ALL SELECT DISTINCT 'proveedor_piezas', vendor_id, part_id, s_suppkey, p_partkey, NULL
FROM lineitem JOIN v ON s_suppkey = l_suppkey JOIN p ON p_partkey = l_partkey
"""
