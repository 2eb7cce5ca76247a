"""Column rules: rounding, parsing, tiers, severities and lots."""

from __future__ import annotations

from pyspark.sql import functions as F

from cratewise.functions import (
    alert_severity,
    clean_text,
    lot_up,
    parse_date,
    parse_number,
    po_severity,
    price_tier,
    round_half_even,
    round_half_up,
)
from cratewise.functions.text import strip_ws


def one(spark, *cols):
    return spark.range(1).select(*cols).first()


def test_rounding(spark):
    r = one(spark, round_half_even(F.lit(1.015), 2).alias("a"), round_half_even(F.lit(2.5)).alias("b"),
            round_half_up(F.lit(2.5)).alias("c"), round_half_even(F.lit(0.5)).alias("d"),
            round_half_even(F.lit(3.5)).alias("e"))
    assert (r.a, r.b, r.c, r.d, r.e) == (1.01, 2.0, 3, 0.0, 4.0)


def test_text_parsing(spark):
    df = spark.createDataFrame(
        [(" 2026-03-05\t", "480.0", "\tNo "), ("3/22/2026", " 12 ", ""), ("TBD", "n/a", None),
         ("2026-02-30", "12d", "   "), (None, "NaN", "x")],
        "d string, n string, t string")
    rows = df.select(parse_date("d").alias("d"), parse_number("n").alias("n"), clean_text("t").alias("t")).collect()
    assert [str(r.d) if r.d else None for r in rows] == ["2026-03-05", "2026-03-22", None, None, None]
    assert [r.n for r in rows] == [480.0, 12.0, None, None, None]
    assert [r.t for r in rows] == ["No", None, None, None, "x"]


def test_tiers_and_severity(spark):
    prices = spark.createDataFrame([(17.99,), (18.0,), (21.99,), (22.0,), (None,)], "p double")
    assert [r[0] for r in prices.select(price_tier("p")).collect()] == [
        "Tier 3", "Tier 2", "Tier 2", "Tier 1", "Tier 3"]
    qty = spark.createDataFrame([(499.0,), (500.0,), (999.0,), (1000.0,), (2000.0,)], "q double")
    assert [r[0] for r in qty.select(po_severity("q")).collect()] == ["Low", "Medium", "Medium", "High", "Critical"]
    shares = spark.createDataFrame([(15.0, 100.0), (30.0, 100.0), (50.0, 100.0), (14.0, 100.0), (10.0, 0.0)],
                                   "s double, d double")
    assert [r[0] for r in shares.select(alert_severity("s", "d")).collect()] == [
        "Medium", "High", "Critical", "Low", "Low"]


def test_lots(spark):
    df = spark.createDataFrame([(1.0,), (50.0,), (51.0,), (855.0,)], "x double")
    assert [r[0] for r in df.select(lot_up("x")).collect()] == [50, 50, 100, 900]


def test_strip_equals_python_and_looks_up_white_space_only_when_needed(spark):
    cells = ["", " ", "a", " a", "a\t", "é", "é　", "\xa0a b\x1f", "a\x85", "~", "\x7fa", " ", "a é"]
    df = spark.createDataFrame([(c,) for c in [*cells, None]], "c string").select("c", strip_ws("c").alias("s"))
    assert [r.s for r in df.collect()] == [*(c.strip() for c in cells), None]
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "CASE WHEN" in plan and plan.index("CASE WHEN") < plan.index("trim(")
