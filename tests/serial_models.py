"""Plain-Python serial models of the ordered jobs, used as brute-force checks.

They read the Parquet files directly and process one request or change at a
time, exactly as the rules are stated; they are slow and only meant for the
small test folders."""

from __future__ import annotations

import json
import os
from decimal import Decimal

import pyarrow.parquet as pq


def _rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def enrol_serial(data_dir: str, cancelled: dict[int, list[int]] | None = None, refunds: dict | None = None) -> dict[int, tuple]:
    """seq -> (aceptada, motivo, saldo_despues).

    ``cancelled`` lists the enrolment ids that are cancelled just before a request;
    ``refunds`` is filled with the student's balance after each of them."""
    alumnos = {r["id"]: r for r in _rows(data_dir, "alumnos")}
    asign = {r["id"]: r for r in _rows(data_dir, "asignaturas")}
    mats = _rows(data_dir, "matriculas")
    counts: dict[int, int] = {}
    pairs: dict[tuple, int] = {}
    for m in mats:
        if m["asignatura_id"] is not None:
            counts[m["asignatura_id"]] = counts.get(m["asignatura_id"], 0) + 1
        if m["alumno_id"] is not None and m["asignatura_id"] is not None:
            pair = m["alumno_id"], m["asignatura_id"]
            pairs[pair] = pairs.get(pair, 0) + 1
    enrolled = {m["id"]: m for m in mats}
    balance = {k: v["saldo"] for k, v in alumnos.items()}
    seen = {}
    for r in _rows(data_dir, "solicitudes"):
        seen.setdefault(r["seq"], r)
    out = {}
    for seq in sorted(seen):
        for number in (cancelled or {}).get(seq, []):
            subject = asign.get(enrolled[number]["asignatura_id"]) if number in enrolled else None
            if subject is None or subject["precio"] is None:
                continue
            gone = enrolled.pop(number)
            a = gone["alumno_id"]
            counts[subject["id"]] -= 1
            if a is not None:
                pairs[a, subject["id"]] -= 1
            if balance.get(a) is not None:
                balance[a] += subject["precio"]
            refunds[number] = balance.get(a)
        r = seen[seq]
        a, s = r["alumno_id"], r["asignatura_id"]
        if a is None or a not in alumnos:
            out[seq] = (False, "alumno", None)
            continue
        bal = balance[a]
        if s is None or s not in asign:
            out[seq] = (False, "asignatura", bal)
            continue
        subj = asign[s]
        if pairs.get((a, s)):
            motivo = "duplicada"
        elif subj["limite_alumnos"] is None:
            motivo = "error"
        elif counts.get(s, 0) >= subj["limite_alumnos"]:
            motivo = "completa"
        elif bal is None or subj["precio"] is None:
            motivo = "error"
        elif bal < subj["precio"]:
            motivo = "saldo"
        else:
            motivo = None
        if motivo is None:
            balance[a] = bal - subj["precio"]
            counts[s] = counts.get(s, 0) + 1
            pairs[a, s] = 1
            out[seq] = (True, None, balance[a])
        else:
            out[seq] = (False, motivo, bal)
    return out


STUDENT_COLS = ["id", "nombre", "apellido", "email", "fecha_nacimiento", "numero_expediente", "saldo", "geom"]
IMAGE = ["nombre", "apellido", "email", "fecha_nacimiento", "numero_expediente", "saldo"]


def _jsonable(row: dict) -> dict:
    out = {}
    for c in STUDENT_COLS:
        v = row.get(c)
        if isinstance(v, Decimal):
            v = float(v)
        elif hasattr(v, "isoformat"):
            v = v.isoformat()
        out[c] = v
    return out


def student_changes_serial(data_dir: str):
    """(final table {id: row}, audit rows {cambio_id: (op, registro_id, before, after, ts)})."""
    table = {r["id"]: dict(r) for r in _rows(data_dir, "alumnos")}
    once = {}
    for c in _rows(data_dir, "cambios_alumnos"):
        once.setdefault(c["cambio_id"], c)
    changes = []
    for c in once.values():
        op = c["operacion"].strip().upper()
        if op not in ("INSERT", "UPDATE", "DELETE"):
            continue
        if op != "DELETE" and any(c[k] is None for k in ("nombre", "apellido", "email", "numero_expediente")):
            continue
        changes.append((c["registrado_en"], c["cambio_id"], op, c))
    changes.sort(key=lambda x: (x[0], x[1]))
    audit = {}
    for ts, cid, op, c in changes:
        key = c["id"]
        cur = table.get(key)
        if op == "DELETE":
            if cur is not None:
                audit[cid] = ("DELETE", key, _jsonable(cur), None, ts)
                del table[key]
            continue
        if op == "UPDATE" and cur is None:
            continue
        new = {"id": key, **{k: c[k] for k in IMAGE}, "geom": cur["geom"] if cur is not None else None}
        kind = "INSERT" if cur is None else "UPDATE"
        audit[cid] = (kind, key, _jsonable(cur) if cur is not None else None, _jsonable(new), ts)
        table[key] = new
    return table, audit


def parse_json(text):
    return None if text is None else json.loads(text)
