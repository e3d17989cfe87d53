"""Enrolment requests and cancellations in one order, so that freed seats and refunds count for later requests.

A cancellation always takes effect, so what it changes for a request is known before any
request is decided: the seats freed in its subject, the money paid back to its student and
whether the pair is still enrolled. With these in each request's own starting facts, the
requests among themselves are decided as they are without cancellations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claustro.operators.ordered_decisions import SEQ_BUCKET
from claustro.operators.scan import exclusive_prefix, largest_key
from claustro.plans.enrolment import balance_updates, context_from_state, decide_requests, new_enrolment_rows, outcome, starting_state
from claustro.session import stored
from claustro.sources.tables import append_rows, load_tables, save_snapshot

EVENT_COLUMNS = ["tipo", "numero", "alumno_id", "asignatura_id", "aceptada", "motivo", "saldo_despues"]
PAIR = ["alumno_id", "asignatura_id"]


def effective_cancellations(cancellations: DataFrame, asignaturas: DataFrame, matriculas: DataFrame) -> DataFrame:
    """The enrolments that a list (matricula_id, seq, cancelado_en) cancels, each just before request `seq`, with the refund.

    An id without an enrolment, or of a subject without a price, changes nothing; of an id listed again the first counts."""
    once = cancellations.groupBy("matricula_id").agg(F.min(F.struct("seq", "cancelado_en")).alias("c"))
    enrolled = matriculas.select(F.col("id").alias("matricula_id"), *PAIR)
    prices = asignaturas.where("precio is not null").select(F.col("id").alias("asignatura_id"), "precio")
    return once.join(enrolled, "matricula_id").join(prices, "asignatura_id").select("matricula_id", "c.seq", *PAIR, "precio", "c.cancelado_en")


def _pairs_with_end(cancelled: DataFrame, matriculas: DataFrame) -> DataFrame:
    """The enrolled pairs and, if every enrolment of a pair is cancelled, before which request the last one is (``hasta``)."""
    rows = matriculas.select(*PAIR, F.lit(1).alias("_left"), F.lit(None).cast("bigint").alias("seq")).unionByName(
        cancelled.select(*PAIR, F.lit(-1).alias("_left"), "seq"))
    return rows.dropna(subset=PAIR).groupBy(*PAIR).agg(F.when(F.sum("_left") == 0, F.max("seq")).alias("hasta"))


def _before(events: DataFrame, key: str, total: str, value: str, width: int, most: int | None = None) -> DataFrame:
    """The sum of `value` over the key's earlier events; at one sequence number, cancellations come before the request."""
    return exclusive_prefix(events, [key], ["seq", "clase", "numero"], F.floor(F.col("seq") / width).cast("bigint"), sums=[(total, value)], most=most)


def context_with_cancellations(requests: DataFrame, cancelled: DataFrame, alumnos: DataFrame, asignaturas: DataFrame,
                               matriculas: DataFrame, width: int = SEQ_BUCKET) -> DataFrame:
    """Requests with the facts that their checks need, as the cancellations before each of them leave these."""
    state = starting_state(alumnos, asignaturas, matriculas) | {"pares": _pairs_with_end(cancelled, matriculas)}
    ctx = stored(context_from_state(requests, state))
    # Cancellations are rows among the requests, so that each request has its sums where it is.
    events = (ctx.withColumns({"clase": F.lit(1), "numero": F.col("seq"), "seat": F.lit(0).cast("bigint"), "refund": F.lit(0).cast("decimal(18,2)")})
              .unionByName(cancelled.select("seq", F.lit(0).alias("clase"), F.col("matricula_id").alias("numero"), *PAIR, F.lit(1).cast("bigint").alias("seat"),
                                            F.col("precio").cast("decimal(18,2)").alias("refund")), allowMissingColumns=True))
    student_events = largest_key(events, "alumno_id")
    events = _before(events, "asignatura_id", "_freed", "seat", width)
    events = _before(events, "alumno_id", "_paid", "refund", width, student_events)
    return (events.where("clase = 1").withColumns({"base_n": F.col("base_n") - F.col("_freed"), "saldo0": F.col("saldo0") + F.col("_paid")})
            .select(*ctx.columns))


def decided_events(requests: DataFrame, cancelled: DataFrame, alumnos: DataFrame, asignaturas: DataFrame,
                   matriculas: DataFrame, width: int = SEQ_BUCKET) -> DataFrame:
    """One row per request ('solicitud') and effective cancellation ('cancelacion'), with the student's balance after it.

    Beside the result columns it has seq, precio and the instant of the event (fecha_hora)."""
    cancelled = stored(cancelled)
    ctx = stored(context_with_cancellations(requests, cancelled, alumnos, asignaturas, matriculas, width))
    decided = stored(outcome(ctx, decide_requests(ctx, width=width, growing=True), width))
    first = alumnos.select(F.col("id").alias("alumno_id"), F.col("saldo").alias("_first"))
    change = F.col("precio").cast("decimal(18,2)")
    moves = (decided.where("aceptada").select("seq", F.lit(1).alias("clase"), F.col("seq").alias("numero"), *PAIR, "precio", (-change).alias("change"),
                                              F.col("solicitado_en").alias("fecha_hora"))
             .unionByName(cancelled.select("seq", F.lit(0).alias("clase"), F.col("matricula_id").alias("numero"), *PAIR, "precio", change.alias("change"),
                                           F.col("cancelado_en").alias("fecha_hora"))))
    refunds = (_before(moves, "alumno_id", "_moved", "change", width).where("clase = 0").join(first, "alumno_id", "left")
               .select(F.lit("cancelacion").alias("tipo"), "numero", *PAIR, F.lit(True).alias("aceptada"), F.lit(None).cast("string").alias("motivo"),
                       (F.col("_first") + F.col("_moved") + F.col("change")).cast("decimal(10,2)").alias("saldo_despues"), "seq", "precio", "fecha_hora"))
    return decided.select(F.lit("solicitud").alias("tipo"), F.col("seq").alias("numero"), *PAIR, "aceptada", "motivo", "saldo_despues", "seq", "precio",
                          F.col("solicitado_en").alias("fecha_hora")).unionByName(refunds)


def enrol_and_cancel(spark: SparkSession, data_dir: str, cancellations: DataFrame) -> DataFrame:
    """Decide the requests of a data folder together with a list of cancellations (matricula_id, seq, cancelado_en)."""
    requests, *tables = load_tables(spark, data_dir, "solicitudes", "alumnos", "asignaturas", "matriculas")
    cancelled = effective_cancellations(cancellations, *tables[1:])
    return decided_events(requests, cancelled, *tables).select(*EVENT_COLUMNS)


def write_enrolments_and_cancellations(spark: SparkSession, data_dir: str, cancellations: DataFrame, out_dir: str) -> dict[str, str]:
    """Decide all events, then write them, the enrolments without cancelled and with accepted ones, the balances after all, and the audit rows.

    A balance change is one UPDATE in the audit; an event that leaves the balance as it was has none."""
    requests, *tables = load_tables(spark, data_dir, "solicitudes", "alumnos", "asignaturas", "matriculas")
    alumnos, asignaturas, matriculas = tables
    cancelled = effective_cancellations(cancellations, asignaturas, matriculas)
    paths = {"eventos": save_snapshot(decided_events(requests, cancelled, *tables), f"{out_dir}/eventos")}
    events = spark.read.parquet(paths["eventos"])
    accepted = events.where("tipo = 'solicitud' and aceptada")
    gone = events.where("tipo = 'cancelacion'").select(F.col("numero").alias("id"))
    added = new_enrolment_rows(accepted.withColumn("solicitado_en", F.col("fecha_hora")), matriculas)
    change = F.when(F.col("tipo") == "cancelacion", F.col("precio")).otherwise(-F.col("precio"))
    moved = events.where("aceptada and precio <> 0").withColumn("change", change)
    total = moved.groupBy(F.col("alumno_id").alias("_aid")).agg(F.sum("change").alias("_change"))
    balances = (alumnos.join(total, alumnos["id"] == total["_aid"], "left")
                .withColumn("saldo", (F.col("saldo") + F.coalesce("_change", F.lit(0))).cast("decimal(10,2)")).select(*alumnos.columns))
    audit = balance_updates(moved.where("saldo_despues is not null").select(
        "alumno_id", (F.col("saldo_despues") - F.col("change")).alias("antes"), F.col("saldo_despues").alias("despues"), "fecha_hora", "tipo", "numero"),
        alumnos, ["tipo", "numero"])
    paths["matriculas"] = save_snapshot(matriculas.join(gone, "id", "left_anti").select(*matriculas.columns).unionByName(added), f"{out_dir}/matriculas")
    paths["alumnos"] = save_snapshot(balances, f"{out_dir}/alumnos")
    paths["auditoria"] = append_rows(audit, f"{out_dir}/auditoria_alumnos")
    return paths
