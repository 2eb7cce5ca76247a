"""Packing plan on the smallest report tables: invariants and a brute-force cross-check."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cratewise.operators import packing
from cratewise.plans import queries


@pytest.fixture(scope="module")
def runs(spark, small_dir):
    return queries.pack_schedule(spark, small_dir).toPandas()


def test_net_available_formula(spark, small_dir):
    pos = queries.net_available_position(spark, small_dir)
    formula = (F.col("InventoryOnHand") + F.col("Inbound") + F.col("Packed") + F.col("TransfersIn")
               - F.col("TransfersOut") - F.col("Demand"))
    assert pos.filter(F.abs(F.col("NetAvailable") - formula) > 1e-9).count() == 0
    assert pos.groupBy("SKUCode", "LocationCode", "Date").count().filter("count > 1").count() == 0


def test_shortages_match_brute_force(spark, small_dir):
    pos = queries.net_available_position(spark, small_dir).toPandas()
    products = queries.star_dim_product(spark, small_dir).toPandas()[["SKUCode", "Commodity"]]
    stock = queries.safety_stock(spark, small_dir).toPandas()[["LocationCode", "Commodity", "SafetyStock"]]
    merged = pos.merge(products, on="SKUCode").merge(stock, on=["LocationCode", "Commodity"])
    expected = merged[merged.NetAvailable < merged.SafetyStock]
    got = queries.sku_shortage_alerts(spark, small_dir).toPandas()
    key = ["SKUCode", "LocationCode", "Date"]
    assert sorted(map(tuple, got[key].values.tolist())) == sorted(map(tuple, expected[key].values.tolist()))
    assert (got.Gap == got.SafetyStock - got.NetAvailable).all()


def test_schedule_invariants(runs):
    assert len(runs) > 0
    assert (runs.feasiblePackQty <= runs.suggestedPackQty).all()
    assert ((runs.fillRatio > 0) & (runs.fillRatio <= 1)).all() or runs.availableLbs.eq(0).any()
    assert (runs.rawConstrained == (runs.fillRatio < 1)).all()
    assert all(p == s - dt.timedelta(days=1) for p, s in zip(runs.packDate, runs.shipDate))
    pools = runs.groupby(["location", "commodity", "packDate"]).fillRatio.nunique()
    assert (pools == 1).all()


def test_projection_and_status(spark, small_dir, runs):
    proj = queries.pack_projection(spark, small_dir).toPandas()
    assert (proj.groupby("id").size() == 7).all()
    first = proj.sort_values(["id", "date"]).groupby("id").head(1)
    assert set(proj.id) == set(runs.id)
    later = proj.merge(first[["id", "date"]], on="id", suffixes=("", "_first"))
    assert (later[later.date != later.date_first].packQty == 0).all()
    status = queries.pack_day_status(spark, small_dir).toPandas()
    assert set(status.status) <= {"At Risk", "Pack Day", "Planned"}
    assert (status[status.projectedInventory < 0].status == "At Risk").all()


def test_packing_never_uses_more_than_the_raw_pool(runs):
    """Each day starts with what the days before left, and its runs fit into that."""
    for _, pool in runs.groupby(["location", "commodity"]):
        used = 0.0
        for _, day in pool.sort_values("packDate").groupby("packDate"):
            used += (day.rawLbsRequired * day.fillRatio).sum()
        assert used <= pool.availableLbs.max() + 1e-6


def test_runs_use_the_yields_and_approvals_of_their_items(spark):
    day = dt.date(2026, 3, 22)
    shortages = spark.createDataFrame([("RT1", "MPL1", day, 9.5, "High"), ("RT2", "MPL1", day, 4.0, "Critical")],
                                      "SKUCode string, LocationCode string, Date date, Gap double, Severity string")
    products = spark.createDataFrame([("RT1", "", "LIME", 18.0), ("RT2", "", "LEMON", 18.0)],
                                     "SKUCode string, ProductDescription string, Commodity string, PackWeight double")
    raw = spark.createDataFrame([("RT1", "MPL1", 3.0), ("RT2", "MPL1", 100.0)], "SKUCode string, LocationCode string, Position double")
    yields = spark.createDataFrame([("RT1", 12.0, 20.0)], "item_no string, raw_lbs_per_case double, raw_case_lbs double")
    runs = packing.pack_schedule(shortages, products, raw, yields)
    # ten cases of 12 pounds from three raw cases of 20; without a yield 18 / 0.9 pounds a case
    assert {(r.skuCode, r.suggestedPackQty, r.rawLbsRequired, r.availableLbs, r.feasiblePackQty) for r in runs.collect()} == {
        ("RT1", 10, 120.0, 60.0, 5), ("RT2", 4, 80.0, 1800.0, 4)}
    approvals = spark.createDataFrame([("RT1", "MPL1", dt.date(2026, 3, 21))] * 2 + [("RT2", "MPL1", day)],
                                      "item_no string, location_code string, pack_date date")
    queue = packing.pack_queue(runs, approvals).collect()
    assert [(r.skuCode, r.approved, r.rawShortfallPct) for r in queue] == [("RT2", False, 0), ("RT1", True, 50)]
    assert {(r.criticalRuns, r.highRuns, r.approvedRuns) for r in queue} == {(1, 1, 1)}
