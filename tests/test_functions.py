"""Column functions against plain-Python statements of the same rules."""

from __future__ import annotations

import math
import random
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from primeledger.functions.names import name_key
from primeledger.plans.sql import name_key_sql
from primeledger.functions.numbers import fixed2, js_number
from primeledger.functions.text import longevity_band, span_label, tier
from tests.support import data_dir

NAME_CASES = [
    ("Zoë O'Hara-Smith", "zoe oharasmith"),
    ("T.J. Moss Jr.", "tj moss"),
    ("Ivo R. Šarić III", "ivo saric"),
    ("Đorđe Lukić", "đorđe lukic"),
    ("Al B C Day", "al c day"),
    ("Max Jr. II", "max jr"),
    ("Jo D’Arc", "jo d’arc"),
    ("Ana  Kovač ", "ana  kovac "),
    ("Bo Lee V", "bo lee"),
    ("Vee", "vee"),
]


def test_name_key_examples(spark):
    df = spark.createDataFrame([(a,) for a, _ in NAME_CASES] + [(None,)], "name string")
    got = {r["name"]: r["k"] for r in df.select("name", name_key("name").alias("k")).collect()}
    for name, key in NAME_CASES:
        assert got[name] == key, name
    assert got[None] is None


def test_name_key_matches_sql_on_every_name(spark):
    root = data_dir("odd")
    con = duckdb.connect()
    keys = dict(con.execute(
        f"SELECT name, {name_key_sql('name')} FROM (SELECT name FROM read_parquet('{root}/advanced_stats.parquet') "
        f"UNION SELECT player_name FROM read_parquet('{root}/modern_totals.parquet'))").fetchall())
    df = spark.createDataFrame([(n,) for n in keys], "name string")
    for r in df.select("name", name_key("name").alias("k")).collect():
        assert r["k"] == keys[r["name"]], r["name"]


def _to_fixed(x: float) -> str | None:
    """A browser's toFixed(2): nearest hundredth of the exact binary value, ties to larger magnitude."""
    if x is None or math.isnan(x):
        return None
    sign = "-" if x < 0 else ""
    q = Decimal(abs(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return f"{sign}{q}"


def test_fixed2_rounds_the_exact_binary_value(spark):
    rng = random.Random(7)
    values = [2.675, 1.005, 0.125, 0.375, -0.001, -0.0, 0.0, 1.0, -1.995, 12.345, 1e-9, 99.995, 3.14159,
              float("nan"), None]
    values += [rng.uniform(-10, 10) for _ in range(300)]
    values += [round(rng.uniform(-10, 10), 3) for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select("x", fixed2("x").alias("t")).collect()
    for r in rows:
        assert r["t"] == _to_fixed(r["x"]), r["x"]
    by_value = {r["x"]: r["t"] for r in rows if r["x"] is not None and not math.isnan(r["x"])}
    assert by_value[2.675] == "2.67"
    assert by_value[-0.001] == "-0.00"


NUMBER_CASES = [
    ("35", 35.0), ("", 0.0), ("   ", 0.0), (" 12 ", 12.0), ("1e2", 100.0), ("1.5", 1.5), (".5", 0.5),
    ("5.", 5.0), ("+7", 7.0), ("-5", -5.0), ("0x10", 16.0), ("0X1f", 31.0), ("0o17", 15.0), ("0b101", 5.0),
    ("-0x10", "nan"), ("abc", "nan"), ("NaN", "nan"), ("Infinity", math.inf), ("-Infinity", -math.inf),
    ("1e", "nan"), ("e5", "nan"), ("1_000", "nan"), ("1d", "nan"), ("0x", "nan"), ("--1", "nan"),
    ("\t42\n", 42.0), ("007", 7.0), ("1,5", "nan"),
]


def test_js_number(spark):
    df = spark.createDataFrame([(s,) for s, _ in NUMBER_CASES] + [(None,)], "s string")
    got = {r["s"]: r["n"] for r in df.select("s", js_number("s").alias("n")).collect()}
    for s, want in NUMBER_CASES:
        if want == "nan":
            assert math.isnan(got[s]), s
        else:
            assert got[s] == want, s
    assert got[None] is None


@pytest.mark.parametrize("z,t,band", [(3.0, "elite", "long"), (2.99, "strong", "durable"), (1.5, "strong", "durable"),
                                      (1.0, "solid", "durable"), (0.99, "solid", "short"), (None, "solid", "short"),
                                      (float("nan"), "solid", "short"), (-4.0, "solid", "short")])
def test_tiers(spark, z, t, band):
    df = spark.createDataFrame([(z,)], "z double")
    r = df.select(tier("z").alias("t"), longevity_band("z").alias("b")).first()
    assert (r["t"], r["b"]) == (t, band)


def test_span_label(spark):
    df = spark.createDataFrame([("1995-96", "1995-96", 1), ("1990-91", "1994-95", 4)], "a string, b string, n long")
    got = [r[0] for r in df.select(span_label("a", "b", "n")).collect()]
    assert got == ["Prime: 1995-96 – 1995-96 (1 season)", "Prime: 1990-91 – 1994-95 (4 seasons)"]


def test_null_scores_never_print_as_text(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "x double")
    assert [r[0] for r in df.select(F.coalesce(fixed2("x"), F.lit("—"))).collect()] == ["—", "—"]


def test_long_hex_octal_and_binary_numbers(spark):
    cases = {"0x64": 100.0, "0xFFFFFFFFFFFFFFFFFFFFFF": 2.0 ** 64, "0x" + "0" * 40 + "1F": 31.0, "0x0": 0.0,
             "0b" + "1" * 70: 2.0 ** 64, "0o17": 15.0}
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    assert {r["s"]: r["n"] for r in df.select("s", js_number("s").alias("n")).collect()} == cases
