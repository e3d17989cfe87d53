"""Declared schemas of the academic and catalogue tables, readers and writers.

Tables are always read with their declared schema (never inferred), so a file
with a drifted type fails loudly instead of changing the meaning of a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])
RING = T.ArrayType(POINT)

SCHEMAS: dict[str, T.StructType] = {
    "profesores": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("nombre", T.StringType()),
        T.StructField("apellido", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("departamento", T.StringType()),
        T.StructField("fecha_contratacion", T.DateType()),
    ]),
    "asignaturas": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("nombre", T.StringType()),
        T.StructField("codigo", T.StringType()),
        T.StructField("creditos", T.IntegerType()),
        T.StructField("profesor_id", T.LongType()),
        T.StructField("precio", T.DecimalType(8, 2)),
        T.StructField("limite_alumnos", T.IntegerType()),
        T.StructField("nombre_i18n", T.StringType()),
        T.StructField("aula", RING),
    ]),
    "alumnos": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("nombre", T.StringType()),
        T.StructField("apellido", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("fecha_nacimiento", T.DateType()),
        T.StructField("numero_expediente", T.StringType()),
        T.StructField("saldo", T.DecimalType(10, 2)),
        T.StructField("geom", POINT),
    ]),
    "matriculas": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("alumno_id", T.LongType()),
        T.StructField("asignatura_id", T.LongType()),
        T.StructField("fecha_matricula", T.DateType()),
        T.StructField("calificacion", T.DecimalType(4, 2)),
    ]),
    "solicitudes": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("alumno_id", T.LongType()),
        T.StructField("asignatura_id", T.LongType()),
        T.StructField("solicitado_en", T.TimestampNTZType()),
        T.StructField("canal", T.StringType()),
    ]),
    "cambios_alumnos": T.StructType([
        T.StructField("cambio_id", T.LongType()),
        T.StructField("operacion", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("nombre", T.StringType()),
        T.StructField("apellido", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("fecha_nacimiento", T.DateType()),
        T.StructField("numero_expediente", T.StringType()),
        T.StructField("saldo", T.DecimalType(10, 2)),
        T.StructField("registrado_en", T.TimestampNTZType()),
    ]),
    "auditoria": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("tabla", T.StringType()),
        T.StructField("operacion", T.StringType()),
        T.StructField("registro_id", T.LongType()),
        T.StructField("datos_anteriores", T.StringType()),
        T.StructField("datos_nuevos", T.StringType()),
        T.StructField("fecha_hora", T.TimestampNTZType()),
    ]),
    "proveedores": T.StructType([
        T.StructField("vendor_id", T.LongType()),
        T.StructField("vendor_name", T.StringType()),
    ]),
    "piezas": T.StructType([
        T.StructField("part_id", T.LongType()),
        T.StructField("part_name", T.StringType()),
    ]),
    "proveedor_piezas": T.StructType([
        T.StructField("vendor_id", T.LongType()),
        T.StructField("part_id", T.LongType()),
    ]),
    "planos": T.StructType([
        T.StructField("part_id", T.LongType()),
        T.StructField("file_extension", T.StringType()),
        T.StructField("drawing_data", T.BinaryType()),
    ]),
}

# Columns the database declares NOT NULL, per table.
REQUIRED = {
    "profesores": ["id", "nombre", "apellido", "email"],
    "asignaturas": ["id", "nombre", "codigo", "creditos"],
    "alumnos": ["id", "nombre", "apellido", "email", "numero_expediente"],
    "matriculas": ["id", "fecha_matricula"],
}

# Declared VARCHAR limits, in characters.
TEXT_LIMITS = {
    "profesores": {"nombre": 100, "apellido": 100, "departamento": 100, "email": 150},
    "asignaturas": {"nombre": 150, "codigo": 20},
    "alumnos": {"nombre": 100, "apellido": 100, "email": 150, "numero_expediente": 20},
    "matriculas": {},
}

# Columns that must be unique within their table (the primary key first).
UNIQUE = {
    "profesores": ["id", "email"],
    "asignaturas": ["id", "codigo"],
    "alumnos": ["id", "email", "numero_expediente"],
    "matriculas": ["id"],
}

# Foreign keys: (child table, child column, parent table).
FOREIGN_KEYS = [
    ("asignaturas", "profesor_id", "profesores"),
    ("matriculas", "alumno_id", "alumnos"),
    ("matriculas", "asignatura_id", "asignaturas"),
]

CORE_TABLES = ["profesores", "asignaturas", "alumnos", "matriculas"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [load(spark, data_dir, n) for n in names]


def load_binary_files(spark: SparkSession, path_glob: str) -> DataFrame:
    """Drawings kept as loose files: part_id from the file name stem, extension
    from its suffix, bytes as BINARY."""
    raw = spark.read.format("binaryFile").load(path_glob)
    name = F.regexp_extract(F.col("path"), r"([^/]+)$", 1)
    return raw.select(
        F.regexp_extract(name, r"^(\d+)", 1).cast("bigint").alias("part_id"),
        F.regexp_extract(name, r"\.([^.]+)$", 1).alias("file_extension"),
        F.col("content").alias("drawing_data"),
    )


def save_snapshot(df: DataFrame, path: str) -> str:
    """Write a full table image (idempotent reload: same input, same files)."""
    df.write.mode("overwrite").parquet(path)
    return path


def append_rows(df: DataFrame, path: str) -> str:
    df.write.mode("append").parquet(path)
    return path


def read_snapshot(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    reader = spark.read
    if name is not None:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(path)
