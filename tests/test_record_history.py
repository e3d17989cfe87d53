"""Change feeds taken from the audit log, and the reports on it, against plain Python models."""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from claustro.plans import audit_reports, record_changes
from claustro.sources.tables import SCHEMAS

CENTS = Decimal("0.01")


def rows_of(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def image(text: str | None) -> dict | None:
    """The JSON object that a text holds, or None."""
    try:
        value = json.loads(text or "", parse_float=Decimal)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def history(data_dir: str) -> list[dict]:
    """Dated changes in order."""
    log = [r for r in rows_of(data_dir, "auditoria") if r["registro_id"] is not None and r["fecha_hora"] is not None]
    return sorted(log, key=lambda r: (r["fecha_hora"], r["id"]))


def typed(column: str, value):
    if value is None or value == "":
        return None
    if column == "precio":
        return Decimal(value).quantize(CENTS, ROUND_HALF_UP)
    return date.fromisoformat(value) if column == "fecha_contratacion" else value


def replayed(data_dir: str, feed: record_changes.Feed) -> tuple[dict, set, int]:
    """The table after the feed, the refused changes and how many changes touched a record, one change at a time."""
    table = {r["id"]: r for r in rows_of(data_dir, feed.table)}
    professors = {r["id"] for r in rows_of(data_dir, "profesores")}
    named = {r[feed.named_by[1]] for r in rows_of(data_dir, feed.named_by[0])}
    required = ("nombre", "codigo", "creditos") if feed.table == "asignaturas" else ("nombre", "apellido", "email")
    refused, touched = set(), 0
    for r in history(data_dir):
        if r["tabla"] != feed.table:
            continue
        key, new = r["registro_id"], image(r["datos_nuevos"])
        if r["operacion"] == "DELETE":
            if key in named:
                refused.add((r["id"], "en_uso"))
            else:
                touched += table.pop(key, None) is not None
        elif new is None:
            refused.add((r["id"], "datos"))
        elif any(new.get(c) is None for c in required):
            refused.add((r["id"], "nulo"))
        elif new.get("profesor_id") is not None and new["profesor_id"] not in professors:
            refused.add((r["id"], "profesor_id"))
        elif r["operacion"] == "INSERT" or key in table:
            kept = {c: table[key][c] if key in table else value for c, value in feed.kept.items()}
            table[key] = {"id": key} | {c: typed(c, new.get(c)) for c in feed.image} | kept
            touched += 1
    return table, refused, touched


def plain(value):
    if hasattr(value, "asDict"):
        return {k: plain(v) for k, v in value.asDict().items()}
    return [plain(v) for v in value] if isinstance(value, list) else value


@pytest.fixture
def made_up_log(spark, tmp_path, sf001) -> str:
    """A data folder whose audit log is made up for the test and holds every kind of refused and odd change."""
    for name in ("asignaturas", "profesores", "matriculas"):
        os.symlink(f"{sf001}/{name}.parquet", tmp_path / f"{name}.parquet")
    subjects = rows_of(sf001, "asignaturas")
    taken = Counter(r["asignatura_id"] for r in rows_of(sf001, "matriculas"))
    free = next(s["id"] for s in subjects if not taken[s["id"]]) if any(not taken[s["id"]] for s in subjects) else 10 ** 12
    used, new = subjects[0]["id"], 10 ** 12 + 1
    whole = {"nombre": "Redes", "codigo": "R1", "creditos": 6.0, "precio": 99.995, "limite_alumnos": 5}
    changes = [
        ("INSERT", new, None, whole), ("UPDATE", new, whole, whole | {"nombre": "Redes II", "profesor_id": 10 ** 12}),
        ("UPDATE", new, whole, whole | {"codigo": None}), ("UPDATE", new + 1, None, whole), ("INSERT", new + 2, None, "[1]"), ("INSERT", new + 2, None, None),
        ("DELETE", used, {}, None), ("DELETE", free, {}, None), ("INSERT", free, None, whole | {"codigo": "R2"}), ("UPDATE", used, {}, whole | {"saldo": 1}),
        ("DELETE", new, {"a": 1, "b": {"x": 1.0, "y": "1.0,"}, "saldo": 10}, None), ("INSERT", new, None, {"b": 1}), ("UPDATE", new, {"b": 1.0, "c": None}, whole)]
    text = lambda x: x if x is None or isinstance(x, str) else json.dumps(x)
    rows = [(k + 1, "asignaturas", op, key, text(a), text(b), datetime(2025, 1, 1, 0, k // 2)) for k, (op, key, a, b) in enumerate(changes)]
    rows += [(90, "asignaturas", "DELETE", None, None, None, datetime(2025, 1, 1)), (91, "asignaturas", "DELETE", new, None, None, None),
             (92, "alumnos", "UPDATE", 7, '{"saldo": 5.005, "n": "a b"}', '{"n": "' + "word " * 40 + '", "saldo": 3}', datetime(2025, 1, 1)),
             (93, "alumnos", "UPDATE", 7, '{"saldo": 4}', '{"saldo": "3"}', datetime(2025, 1, 2)), (94, "alumnos", "UPDATE", 7, '{"saldo": 4}', '{"saldo": 1e9}', datetime(2025, 1, 3)),
             (95, "alumnos", "UPDATE", 7, '{"saldo": 4}', '{"saldo": 6.5}', datetime(2025, 1, 3))]
    spark.createDataFrame(rows, SCHEMAS["auditoria"]).write.parquet(str(tmp_path / "log"))
    spark.read.parquet(str(tmp_path / "log")).coalesce(1).write.parquet(str(tmp_path / "one"))
    part = next(p for p in (tmp_path / "one").iterdir() if p.suffix == ".parquet")
    os.symlink(part, tmp_path / "auditoria.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("feed", [record_changes.SUBJECTS, record_changes.PROFESSORS], ids=lambda f: f.table)
@pytest.mark.parametrize("folder", ["sf001", "odd", "made_up_log"])
def test_record_changes_match_a_serial_model(spark, request, tmp_path_factory, feed, folder):
    data_dir = request.getfixturevalue(folder)
    table, refused, touched = replayed(data_dir, feed)
    paths = record_changes.write_record_changes(spark, data_dir, feed, str(tmp_path_factory.mktemp("out")))
    got = {r["id"]: plain(r) for r in spark.read.parquet(paths["snapshot"]).collect()}
    assert got == {k: {c: r[c] for c in feed.columns} for k, r in table.items()}
    assert {(r.auditoria_id, r.motivo) for r in spark.read.parquet(paths["refused"]).collect()} == refused
    assert spark.read.parquet(paths["trail"]).count() == touched
    shared = {v: n for v, n in Counter(r[feed.distinct] for r in table.values()).items() if n > 1}
    assert {r[0]: r[1] for r in spark.read.parquet(paths["shared"]).collect()} == shared


def differing(a: dict, b: dict) -> list[str]:
    return sorted(k for k in a.keys() | b.keys() if a.get(k) != b.get(k) or isinstance(a.get(k), bool) != isinstance(b.get(k), bool))


def balance(text: str | None, most: int = 38) -> Decimal | None:
    value = (image(text) or {}).get("saldo")
    if isinstance(value, bool) or not isinstance(value, (int, Decimal)):
        return None
    try:
        rounded = Decimal(value).quantize(CENTS, ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return rounded if abs(rounded) < 10 ** most else None


def preview(text: str | None) -> str:
    if text is None or len(text) <= 125:
        return "—" if text is None else text
    head = text[:117]
    return (head[:head.rindex(" ")] if " " in head else head) + "..."


@pytest.mark.parametrize("folder", ["sf001", "odd", "made_up_log"])
def test_audit_reports_match_plain_models(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {r.id: tuple(r)[1:] for r in audit_reports.audit_change_report(spark, data_dir).collect()}
    money = lambda amount: "—" if amount is None else f"{amount} €"
    for r in rows_of(data_dir, "auditoria"):
        a, b = image(r["datos_anteriores"]), image(r["datos_nuevos"])
        assert got.pop(r["id"]) == (differing(a, b) if a is not None and b is not None else [], money(balance(r["datos_anteriores"])),
                                    money(balance(r["datos_nuevos"])), preview(r["datos_anteriores"]), preview(r["datos_nuevos"]))
    assert not got

    last, unlogged = {}, set()
    for r in history(data_dir):
        before = last.get((r["tabla"], r["registro_id"]))
        last[r["tabla"], r["registro_id"]] = r
        if before:
            left = "gone" if before["operacion"] == "DELETE" else image(before["datos_nuevos"])
            expected = "gone" if r["operacion"] == "INSERT" else image(r["datos_anteriores"])
            if left is None or expected is None or left == expected == "gone":
                continue
            fields = [] if "gone" in (left, expected) else differing(left, expected)
            if fields or "gone" in (left, expected):
                unlogged.add((r["tabla"], r["registro_id"], before["id"], r["id"], tuple(fields)))
    assert {(*tuple(r)[:4], tuple(r.campos)) for r in audit_reports.unlogged_changes(spark, data_dir).collect()} == unlogged


@pytest.mark.parametrize("folder", ["sf001", "odd", "made_up_log"])
def test_account_statements_match_a_plain_model(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    years = defaultdict(list)
    for r in history(data_dir):
        a, b = balance(r["datos_anteriores"], 8), balance(r["datos_nuevos"], 8)
        if r["tabla"] == "alumnos" and r["operacion"] == "UPDATE" and a is not None and b is not None:
            years[r["registro_id"], r["fecha_hora"].year].append((a, b))
    want = set()
    for key, entries in years.items():
        changes = [b - a for a, b in entries]
        charges, credits = -sum(min(c, 0) for c in changes), sum(max(c, 0) for c in changes)
        first, end = entries[0][0], entries[-1][1]
        want.add((*key, first, charges, credits, sum(c != 0 for c in changes), end - first - credits + charges, end))
    assert {tuple(r) for r in audit_reports.student_account_statements(spark, data_dir).collect()} == want
