"""Reusable operators: prefix scans, positions, paging, upsert, schema extension,
snapshot difference."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claustro.functions.labels import round_half_up_ratio, total_pages
from claustro.operators.maintenance import add_columns, snapshot_diff, upsert
from claustro.operators.paging import keyset_page, page, page_number, positions, with_page_totals


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        key = 7 if rnd.random() < 0.34 else rnd.randint(1, 40)  # one key holds a third of the rows
        val = rnd.choice([None, rnd.randint(-5, 20)])
        rows.append((i, key, val))
    return spark.createDataFrame(rows, "seq bigint, k bigint, v bigint")


def test_positions_equal_row_number(spark, skewed):
    out = positions(skewed, [F.col("v").asc_nulls_first(), F.col("seq")], "p", within=["k"])
    w = Window.partitionBy("k").orderBy(F.col("v").asc_nulls_first(), "seq")
    ref = skewed.select("seq", F.row_number().over(w).alias("p"))
    assert {r.seq: r.p for r in out.collect()} == {r.seq: r.p for r in ref.collect()}
    glob = positions(skewed, [F.col("seq").desc()], "p")
    assert {r.seq: r.p for r in glob.collect()} == {i: 3000 - i for i in range(3000)}


def test_pages_concatenate_to_full_sort(spark, skewed):
    order = [F.col("k"), F.col("seq")]
    full = [r.seq for r in skewed.orderBy(*order).collect()]
    pages = []
    for n in range(1, 3000 // 20 + 2):
        pages += [r.seq for r in page(skewed, order, n, 20).collect()]
    assert pages == full
    assert page_number(0) == 1 and page_number(-3) == 1 and page_number(None) == 1
    shown = with_page_totals(page(skewed.filter("k = -1"), order, 1), skewed.filter("k = -1"))
    assert shown.count() == 0
    totals = spark.createDataFrame([(0,), (1,), (20,), (21,), (40,)], "t bigint").select(total_pages("t").alias("p"))
    assert [r.p for r in totals.collect()] == [1, 1, 1, 2, 2]


def test_keyset_page_equals_offset_page(spark, skewed):
    order = [F.col("k").desc(), F.col("seq")]
    full = skewed.orderBy(*order).collect()
    last = full[99]
    after = (F.col("k") < last.k) | ((F.col("k") == last.k) & (F.col("seq") > last.seq))
    got = [r.seq for r in keyset_page(skewed, after, order, 20, position="pos").orderBy("pos").collect()]
    assert got == [r.seq for r in full[100:120]]


def test_exact_half_up_mean(spark):
    # sums in cents and counts chosen so the quotient sits exactly on or next to a half cent
    df = spark.createDataFrame([(1005, 2), (1004, 2), (1, 3), (2, 3), (-1005, 2), (250, 1)], "c bigint, n bigint")
    got = [str(r.m) for r in df.select(round_half_up_ratio("c", "n").alias("m")).collect()]
    assert got == ["5.03", "5.02", "0.00", "0.01", "-5.03", "2.50"]


def test_upsert_is_idempotent(spark):
    snap = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    rows = spark.createDataFrame([(2, "B"), (3, "C")], "k bigint, v string")
    once = upsert(snap, rows, ["k"])
    twice = upsert(once, rows, ["k"])
    assert sorted(once.collect()) == sorted(twice.collect()) == [(1, "a"), (2, "B"), (3, "C")]


def test_add_columns_is_noop_when_present(spark):
    df = spark.createDataFrame([(1, 5)], "id bigint, limite_alumnos int")
    out = add_columns(df, {"limite_alumnos": (T.IntegerType(), 30), "precio": (T.DecimalType(8, 2), "150.00")})
    r = out.first()
    assert r.limite_alumnos == 5 and str(r.precio) == "150.00"


def test_snapshot_diff_reports_net_changes(spark):
    old = spark.createDataFrame([(1, "a", 1.0), (2, "b", None), (3, "c", 3.0)], "id bigint, x string, y double")
    new = spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0), (4, "d", None)], "id bigint, x string, y double")
    got = {r.id: (r.operacion, list(r.columnas_cambiadas)) for r in snapshot_diff(old, new, "id", ["x", "y"]).collect()}
    assert got == {2: ("UPDATE", ["y"]), 3: ("DELETE", []), 4: ("INSERT", [])}


def test_kth_row_and_attach_by_rank(spark):
    from claustro.operators.paging import attach_by_rank, kth_row
    df = spark.createDataFrame([(i, None) for i in (5, 3, 9, 1)], "id bigint, g string")
    assert kth_row(df, [F.col("id")], 2).first().id == 5
    values = spark.createDataFrame([(1, "a"), (3, "c")], "k int, g string")
    got = {r.id: r.g for r in attach_by_rank(df, [F.col("id")], values, "k", ["g"]).collect()}
    assert got == {1: "a", 3: None, 5: "c", 9: None}


def test_display_labels(spark):
    from claustro.functions.labels import money_text, preview_text
    from claustro.functions.text import equals_folded
    df = spark.createDataFrame([("1234.5", "x" * 130, "García"), (None, "short", "GARCIA")],
                               "m string, t string, n string")
    rows = df.select(money_text(F.col("m").cast("decimal(10,2)")).alias("m"), preview_text("t").alias("t"),
                     equals_folded("n", "garcia").alias("e")).collect()
    assert rows[0].m == "1234.50 €" and rows[1].m == "—"
    assert rows[0].t == "x" * 120 + "..." and rows[1].t == "short"
    assert rows[0].e and rows[1].e
