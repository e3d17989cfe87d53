"""Folding, trigrams, similarity and the whole-table joins."""

from __future__ import annotations

import itertools

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claustro.functions.text import fold, fold_python, similarity, trigrams
from claustro.operators import fuzzy
from claustro.operators.fuzzy import edit_one_self_join, trigram_self_join
from claustro.plans import text_search


def _lev(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _trgm(text: str) -> set[str]:
    import regex
    words = [w for w in regex.split(r"[^\p{L}\p{N}]+", text.lower()) if w]
    return {("  " + w + " ")[i:i + 3] for w in words for i in range(len(w) + 1)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_fold_matches_unicode_model(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = text_search.fold_student_names(spark, data_dir).collect()
    src = {r["id"]: r for r in pq.read_table(f"{data_dir}/alumnos.parquet").to_pylist()}
    for r in rows:
        assert r.nombre_plano == fold_python(src[r.id]["nombre"])
        assert r.apellido_plano == fold_python(src[r.id]["apellido"])


def test_fold_laws(spark):
    # made-up names for the test
    words = ["Ñandú", "GARCÍA", "garcia", "Straße", "Æsir", "cœur", "Über", "ÀÉÎÕÜ", "  ñu  ", "é"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    out = df.select("w", fold("w").alias("f"), fold(fold("w")).alias("ff"), fold(F.upper("w")).alias("fu")).collect()
    for r in out:
        assert r.f == r.ff == fold_python(r.w)
        assert r.fu == r.f or "ß" in r.w  # upper('ß') is 'SS', which folds to 'ss' as well
    got = {r.w: r.f for r in out}
    assert got["GARCÍA"] == got["garcia"] == "garcia"
    assert got["Straße"] == "strasse" and got["Æsir"] == "aesir" and got["cœur"] == "coeur"
    assert got["é"] == "e"


def test_trigram_examples(spark):
    df = spark.createDataFrame([("bases de datos",), ("Gestión de Datos",), ("",), (None,), ("!!",)], "t string")
    rows = df.select("t", F.array_sort(trigrams("t")).alias("g")).collect()
    got = {r.t: r.g for r in rows}
    assert got["bases de datos"] == sorted(["  b", " ba", "bas", "ase", "ses", "es ", "  d", " de", "de ", " da", "dat",
                                            "ato", "tos", "os "])
    assert len(got["Gestión de Datos"]) == 16 and "ión" in got["Gestión de Datos"] and "ón " in got["Gestión de Datos"]
    assert got[""] == [] and got[None] == [] and got["!!"] == []


def test_similarity_examples(spark):
    # made-up subject names for the test
    pairs = [("Programación I", "Programacion"), ("Bases de Datos", "datos"), ("", ""), ("abc", "")]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [r.s for r in df.select(similarity("a", "b").alias("s")).collect()]
    for (a, b), s in zip(pairs, got):
        ta, tb = _trgm(a), _trgm(b)
        exp = 0.0 if not (ta | tb) else len(ta & tb) / len(ta | tb)
        assert abs(s - exp) < 1e-12


@pytest.mark.parametrize("threshold, part", [(0.3, 5_000), (0.6, 5_000), (0.9, 5_000), (0.3, 3)])
def test_trigram_join_equals_brute_force(spark, sf001, monkeypatch, threshold, part):
    monkeypatch.setattr(fuzzy, "ROWS_PER_PART", part)
    names = sorted({r["apellido"] for r in pq.read_table(f"{sf001}/alumnos.parquet").to_pylist()})
    # made-up variants that differ by one letter or accent, to have close pairs
    names += ["Garcia", "García", "Garcías", "GARCIA", "Martinez", "Martínez", "Martines"]
    df = spark.createDataFrame([(n,) for n in names], "apellido string")
    got = {(r.a, r.b) for r in trigram_self_join(df, "apellido", threshold).collect()}
    exp = set()
    uniq = sorted(set(names))
    grams = {n: _trgm(n) for n in uniq}
    for a, b in itertools.combinations(uniq, 2):
        u = grams[a] | grams[b]
        if u and len(grams[a] & grams[b]) / len(u) >= threshold:
            exp.add((a, b))
    assert got == exp


def test_edit_join_equals_brute_force(spark, sf001):
    codes = sorted({r["codigo"] for r in pq.read_table(f"{sf001}/asignaturas.parquet").to_pylist()})
    # made-up codes around real ones: one substitution, insertion, deletion, and a far one
    codes += ["PRG1001", "PRG1002", "PRG10012", "PRG101", "XYZ9999", "prg1001", "PRG1OO1"]
    df = spark.createDataFrame([(c,) for c in codes], "codigo string")
    got = {(r.a, r.b) for r in edit_one_self_join(df, "codigo").collect()}
    uniq = sorted(set(codes))
    exp = {(a, b) for a, b in itertools.combinations(uniq, 2) if _lev(a, b) == 1}
    assert got == exp


def test_codes_within_distance_ranks(spark, sf001):
    rows = text_search.codes_within_edit_distance(spark, sf001, target="TGR1000", bound=2).collect()
    src = pq.read_table(f"{sf001}/asignaturas.parquet").to_pylist()
    exp = sorted(((_lev(r["codigo"], "TGR1000"), r["codigo"], r["id"]) for r in src if _lev(r["codigo"], "TGR1000") <= 2))
    got = sorted((r.distancia, r.codigo, r.id, r.puesto) for r in rows)
    assert [g[:3] for g in got] == exp
    assert [g[3] for g in got] == list(range(1, len(exp) + 1))


def test_unaccented_search_is_case_and_accent_blind(spark, sf001):
    a = {r.id for r in text_search.subject_name_contains_unaccented(spark, sf001, "Programación").collect()}
    b = {r.id for r in text_search.subject_name_contains_unaccented(spark, sf001, "programacion").collect()}
    c = {r.id for r in text_search.subject_name_contains_unaccented(spark, sf001, "PROGRAMACIÓN").collect()}
    src = pq.read_table(f"{sf001}/asignaturas.parquet").to_pylist()
    exp = {r["id"] for r in src if "programacion" in fold_python(r["nombre"])}
    assert a == b == c == exp
