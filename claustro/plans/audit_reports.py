"""What the audit log tells about records: their state at a past instant, what each
change altered, changes that left no row, and students' yearly account statements.

All work per record is partial aggregation or a prefix over days, so a record with a
large share of all changes isn't left to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claustro.functions.json_values import changed_keys, json_number, json_object
from claustro.functions.labels import money_text, shortened_text
from claustro.operators.scan import exclusive_prefix
from claustro.sources.tables import load


def _dated(log: DataFrame) -> DataFrame:
    return log.where(F.col("registro_id").isNotNull() & F.col("fecha_hora").isNotNull())


def records_as_of(spark: SparkSession, data_dir: str, instant: str = "2025-01-01 00:00:00") -> DataFrame:
    """Every audited record as it stood at an instant: after the last change up to then, or else before the first later one."""
    at = F.struct("fecha_hora", "id")
    past = F.col("fecha_hora") <= F.to_timestamp_ntz(F.lit(instant))
    after = F.struct((F.col("operacion") != "DELETE").alias("existia"), F.col("datos_nuevos").alias("datos"), F.col("id").alias("auditoria_id"))
    before = F.struct((F.col("operacion") != "INSERT").alias("existia"), F.col("datos_anteriores").alias("datos"), F.col("id").alias("auditoria_id"))
    state = F.coalesce(F.max_by(after, F.when(past, at)), F.min_by(before, F.when(~past, at)))
    return (_dated(load(spark, data_dir, "auditoria")).groupBy("tabla", "registro_id").agg(state.alias("s"))
            .select("tabla", "registro_id", "s.existia", F.when(F.col("s.existia"), F.col("s.datos")).alias("datos"), "s.auditoria_id"))


RECORDS_AS_OF_SQL = """
WITH a AS (SELECT *, fecha_hora <= TIMESTAMP '2025-01-01 00:00:00' AS past FROM auditoria WHERE registro_id IS NOT NULL AND fecha_hora IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY tabla, registro_id ORDER BY past DESC,
        CASE WHEN past THEN -epoch_us(fecha_hora) ELSE epoch_us(fecha_hora) END, CASE WHEN past THEN -id ELSE id END) AS n FROM a),
s AS (SELECT *, CASE WHEN past THEN operacion <> 'DELETE' ELSE operacion <> 'INSERT' END AS existia FROM r WHERE n = 1)
SELECT tabla, registro_id, existia, CASE WHEN existia THEN CASE WHEN past THEN datos_nuevos ELSE datos_anteriores END END AS datos, id AS auditoria_id
FROM s
"""


def audit_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit log made readable: fields changed, balance before and after, and a short preview of both images."""
    log = load(spark, data_dir, "auditoria").select("id", "datos_anteriores", "datos_nuevos", json_object("datos_anteriores").alias("a"),
                                                    json_object("datos_nuevos").alias("b"))
    balance = lambda image: money_text(json_number(F.try_element_at(image, F.lit("saldo")), "decimal(36,2)"))
    preview = lambda c: F.coalesce(shortened_text(c), F.lit("—"))
    return log.select("id", F.coalesce(changed_keys(F.col("a"), F.col("b")), F.array().cast("array<string>")).alias("campos"),
                      balance(F.col("a")).alias("saldo_anterior"), balance(F.col("b")).alias("saldo_nuevo"),
                      preview("datos_anteriores").alias("vista_anterior"), preview("datos_nuevos").alias("vista_nueva"))


def unlogged_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where a change expects another state than the change before it left: something altered the record without a row.

    An image that is null or no JSON object is unknown and differs from nothing."""
    log = _dated(load(spark, data_dir, "auditoria")).withColumn("_left", F.struct(F.col("id"), (F.col("operacion") != "DELETE").alias("there"), "datos_nuevos"))
    day = F.datediff(F.to_date("fecha_hora"), F.lit("1970-01-01").cast("date")).cast("bigint")
    log = exclusive_prefix(log, ["tabla", "registro_id"], ["fecha_hora", "id"], day, lasts=[("_before", "_left")]).where("_before is not null").select(
        "tabla", "registro_id", F.col("_before.id").alias("anterior_id"), F.col("id").alias("auditoria_id"),
        F.col("_before.there").alias("left"), (F.col("operacion") != "INSERT").alias("expected"),
        json_object("_before.datos_nuevos").alias("a"), json_object("datos_anteriores").alias("b"))
    both = F.col("left") & F.col("expected")
    campos = F.when(both, F.coalesce(changed_keys(F.col("a"), F.col("b")), F.array().cast("array<string>"))).otherwise(F.array().cast("array<string>"))
    known = lambda there, image: ~F.col(there) | F.col(image).isNotNull()
    return (log.withColumn("campos", campos).where((F.size("campos") > 0) | ((F.col("left") != F.col("expected")) & known("left", "a") & known("expected", "b")))
            .select("tabla", "registro_id", "anterior_id", "auditoria_id", "campos"))


def student_account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per student and year: opening balance, charges, credits, the difference that no change explains, and closing balance."""
    log = _dated(load(spark, data_dir, "auditoria").where((F.col("tabla") == "alumnos") & (F.col("operacion") == "UPDATE")))
    balance = lambda c: json_number(F.try_element_at(json_object(c), F.lit("saldo")), "decimal(10,2)")
    entries = log.select(F.col("registro_id").alias("alumno_id"), F.year("fecha_hora").alias("anio"), F.struct("fecha_hora", "id").alias("at"),
                         balance("datos_anteriores").alias("a"), balance("datos_nuevos").alias("b")).where("a is not null and b is not null")
    change = F.col("b") - F.col("a")
    total: dict[str, Column] = {"cargos": F.greatest(-change, F.lit(0)), "abonos": F.greatest(change, F.lit(0))}
    sums = {name: F.sum(amount).cast("decimal(20,2)").alias(name) for name, amount in total.items()}
    years = entries.groupBy("alumno_id", "anio").agg(
        F.min_by("a", "at").alias("saldo_inicial"), sums["cargos"], sums["abonos"], F.count_if(change != 0).alias("movimientos"),
        F.max_by("b", "at").alias("saldo_final"))
    unexplained = F.col("saldo_final") - F.col("saldo_inicial") - F.col("abonos") + F.col("cargos")
    return years.select("alumno_id", "anio", "saldo_inicial", "cargos", "abonos", "movimientos", unexplained.cast("decimal(20,2)").alias("sin_explicar"), "saldo_final")
