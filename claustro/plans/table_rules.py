"""Declared table rules as set-based checks, and the validated load of the four
core tables into clean snapshots with a quarantine of rejected rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claustro.operators.maintenance import rows_sharing_value
from claustro.session import stored
from claustro.sources.tables import CORE_TABLES, FOREIGN_KEYS, REQUIRED, TEXT_LIMITS, UNIQUE, load, save_snapshot

PAIR = ["alumno_id", "asignatura_id"]


def _any(preds):
    return reduce(lambda a, b: a | b, preds, F.lit(False))


def null_violation(table: str):
    return _any([F.col(c).isNull() for c in REQUIRED[table]])


def length_violation(table: str):
    return _any([F.coalesce(F.char_length(F.col(c)) > n, F.lit(False)) for c, n in TEXT_LIMITS[table].items()])


def unique_violators(df: DataFrame, table: str) -> DataFrame:
    """Ids of rows sharing any unique column's value with another row (each once)."""
    parts = [rows_sharing_value(df, [c]) for c in UNIQUE[table]]
    return reduce(lambda a, b: a.unionByName(b), parts).distinct()


def check_constraints_on(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (tabla, id, regla) broken on the raw rows."""
    out = []
    for t in CORE_TABLES:
        df = tables[t]
        lit_t = F.lit(t).alias("tabla")
        # rules that a row breaks by itself are read off in one pass
        own = F.array(F.when(null_violation(t), F.lit("no_nulo")), F.when(length_violation(t), F.lit("longitud")))
        out.append(df.select(lit_t, "id", F.explode(F.array_compact(own)).alias("regla")))
        out.append(unique_violators(df, t).select(lit_t, "id", F.lit("unico").alias("regla")))
    m = tables["matriculas"]
    out.append(rows_sharing_value(m, PAIR).select(F.lit("matriculas").alias("tabla"), "id", F.lit("par_unico").alias("regla")))
    for child, fk, parent in FOREIGN_KEYS:
        c, p = tables[child], tables[parent].select(F.col("id").alias("_pid"))
        orphans = c.filter(F.col(fk).isNotNull()).join(p, F.col(fk) == F.col("_pid"), "left_anti")
        out.append(orphans.select(F.lit(child).alias("tabla"), "id", F.lit("clave_ajena").alias("regla")))
    return reduce(lambda a, b: a.unionByName(b), out).distinct()


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_constraints_on({t: load(spark, data_dir, t) for t in CORE_TABLES})


def _repeated(df: DataFrame, cols: list[str], *more) -> DataFrame:
    """The values of some columns, none null, that several rows hold."""
    return (df.dropna(subset=cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_rows"), *more).where("_rows > 1").drop("_rows"))


def _marked(df: DataFrame, keys: DataFrame, cols: list[str], broken, rule: str) -> DataFrame:
    """Rows whose values of `cols` are among the keys, and that no other rule rejects, get this rule if `broken` holds.

    Keys that break a rule are few as a rule. They are stored first, so that the planner knows their size and sends
    them to the rows, instead of moving all rows to them."""
    keys = stored(keys).withColumn("_hit", F.lit(True))
    marked = df.join(keys, cols, "left").withColumn("regla", F.coalesce("regla", F.when(F.col("_hit") & broken, F.lit(rule))))
    return marked.select(*df.columns)


def flagged_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The core tables with the first broken rule of each row in ``regla``, null if it breaks none.

    Rules apply in table order so a foreign key is checked against the accepted parent rows; a repeated
    enrolment pair keeps only its smallest id among rows that pass every other rule."""
    result = {}
    for t in CORE_TABLES:
        df = tables[t]
        flagged = df.withColumn("regla", F.when(null_violation(t), F.lit("no_nulo")).when(length_violation(t), F.lit("longitud")))
        for c in UNIQUE[t]:
            flagged = _marked(flagged, _repeated(df, [c]), [c], F.lit(True), "unico")
        for child, fk, parent in FOREIGN_KEYS:
            if child == t:
                accepted = result[parent].where("regla is null").select(F.col("id").alias(fk))
                unknown = df.groupBy(fk).agg(F.count(F.lit(1)).alias("_rows")).drop("_rows").dropna().join(accepted, fk, "left_anti")
                flagged = _marked(flagged, unknown, [fk], F.lit(True), "clave_ajena")
        if t == "matriculas":
            again = _repeated(flagged.where("regla is null"), PAIR, F.min("id").alias("_first"))
            flagged = _marked(flagged, again, PAIR, F.col("id") != F.col("_first"), "par_unico")
        result[t] = flagged
    return result


def validated_tables(tables: dict[str, DataFrame]) -> dict[str, tuple[DataFrame, DataFrame]]:
    """(accepted, rejected) per core table. Rejected rows carry the first broken rule in ``regla``."""
    return {t: (df.where("regla is null").drop("regla"), df.where("regla is not null")) for t, df in flagged_tables(tables).items()}


def load_academic_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, loaded and rejected per core table."""
    flagged = flagged_tables({t: load(spark, data_dir, t) for t in CORE_TABLES})
    counts = [df.agg(F.lit(t).alias("tabla"), F.count(F.lit(1)).alias("leidas"), F.count_if(F.col("regla").isNull()).alias("cargadas"),
                     F.count_if(F.col("regla").isNotNull()).alias("rechazadas")) for t, df in flagged.items()]
    return reduce(lambda a, b: a.unionByName(b), counts)


def write_academic_tables(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write each table's accepted rows as a snapshot and all rejected rows, with
    table, id and rule, to one quarantine table. Same input, same files."""
    res = validated_tables({t: load(spark, data_dir, t) for t in CORE_TABLES})
    paths = {}
    quarantine = []
    for t in CORE_TABLES:
        acc, rej = res[t]
        paths[t] = save_snapshot(acc, f"{out_dir}/{t}")
        quarantine.append(rej.select(F.lit(t).alias("tabla"), "id", "regla"))
    paths["cuarentena"] = save_snapshot(reduce(lambda a, b: a.unionByName(b), quarantine), f"{out_dir}/cuarentena")
    return paths


CHECK_CONSTRAINTS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'profesores' AS tabla, id, 'no_nulo' AS regla FROM profesores WHERE id IS NULL OR nombre IS NULL OR apellido IS NULL OR email IS NULL
  UNION ALL SELECT 'profesores', id, 'longitud' FROM profesores WHERE length(nombre) > 100 OR length(apellido) > 100 OR length(departamento) > 100 OR length(email) > 150
  UNION ALL SELECT 'profesores', id, 'unico' FROM profesores WHERE id IN (SELECT id FROM profesores GROUP BY id HAVING count(*) > 1) OR email IN (SELECT email FROM profesores GROUP BY email HAVING count(*) > 1)
  UNION ALL SELECT 'asignaturas', id, 'no_nulo' FROM asignaturas WHERE id IS NULL OR nombre IS NULL OR codigo IS NULL OR creditos IS NULL
  UNION ALL SELECT 'asignaturas', id, 'longitud' FROM asignaturas WHERE length(nombre) > 150 OR length(codigo) > 20
  UNION ALL SELECT 'asignaturas', id, 'unico' FROM asignaturas WHERE id IN (SELECT id FROM asignaturas GROUP BY id HAVING count(*) > 1) OR codigo IN (SELECT codigo FROM asignaturas GROUP BY codigo HAVING count(*) > 1)
  UNION ALL SELECT 'asignaturas', id, 'clave_ajena' FROM asignaturas WHERE profesor_id IS NOT NULL AND profesor_id NOT IN (SELECT id FROM profesores WHERE id IS NOT NULL)
  UNION ALL SELECT 'alumnos', id, 'no_nulo' FROM alumnos WHERE id IS NULL OR nombre IS NULL OR apellido IS NULL OR email IS NULL OR numero_expediente IS NULL
  UNION ALL SELECT 'alumnos', id, 'longitud' FROM alumnos WHERE length(nombre) > 100 OR length(apellido) > 100 OR length(email) > 150 OR length(numero_expediente) > 20
  UNION ALL SELECT 'alumnos', id, 'unico' FROM alumnos WHERE id IN (SELECT id FROM alumnos GROUP BY id HAVING count(*) > 1) OR email IN (SELECT email FROM alumnos GROUP BY email HAVING count(*) > 1) OR numero_expediente IN (SELECT numero_expediente FROM alumnos GROUP BY numero_expediente HAVING count(*) > 1)
  UNION ALL SELECT 'matriculas', id, 'no_nulo' FROM matriculas WHERE id IS NULL OR fecha_matricula IS NULL
  UNION ALL SELECT 'matriculas', id, 'unico' FROM matriculas WHERE id IN (SELECT id FROM matriculas GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'matriculas', m.id, 'par_unico' FROM matriculas m JOIN (SELECT alumno_id, asignatura_id FROM matriculas WHERE alumno_id IS NOT NULL AND asignatura_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1) d USING (alumno_id, asignatura_id)
  UNION ALL SELECT 'matriculas', id, 'clave_ajena' FROM matriculas WHERE (alumno_id IS NOT NULL AND alumno_id NOT IN (SELECT id FROM alumnos WHERE id IS NOT NULL)) OR (asignatura_id IS NOT NULL AND asignatura_id NOT IN (SELECT id FROM asignaturas WHERE id IS NOT NULL))
) t
"""
