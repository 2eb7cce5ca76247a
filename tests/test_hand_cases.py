"""Results worked out by hand for cases that are easy to get wrong."""

from __future__ import annotations

import datetime as dt

import pytest

from cratewise.operators.packing import pack_projection
from cratewise.operators.planning_report import POSITION_COLUMNS, merge_planning_snapshots
from cratewise.operators.review import alert_drilldown
from cratewise.operators.scenarios import revenue_impact
from cratewise.plans import queries
from cratewise.streaming.runner import fold_stream


def test_orders_without_a_tier_count_in_the_total_only(spark):
    rows = spark.createDataFrame(
        [(1, "Tier 1", 10, 8, 2.0, 4.0), (1, None, 5, 5, 2.0, -1.0), (1, "Tier 1", 3, 3, None, None)],
        "scenario_id long, priority_tier string, Final_Allocated_Qty long, Flat_Allocated_Qty long, "
        "Unit_Price double, Revenue_Saved double")
    got = {r.priority_tier: tuple(r)[2:] for r in revenue_impact(rows).collect()}
    assert got == {"Tier 1": (20.0, 16.0, 4.0, 4.0), None: (30.0, 26.0, 3.0, 4.0)}


def test_flat_revenue_rounds_cases_before_pricing(spark):
    lines = spark.createDataFrame([("A", 1, None, 7, 3.0, 10.0)], "AlertID string, CustomerKey long, ShipDate date, "
                                  "SKUKey long, OrderedQty double, UnitPrice double")
    alerts = spark.createDataFrame([("A", 2.0)], "AlertID string, AvailableSupply double")
    # a third is short: 3 x 2/3 = 2 cases flat; the low price cuts two thirds, so 1 case stays
    row = alert_drilldown(lines, alerts).first()
    assert (row.FlatRevenue, row.TierRevenue, row.Protected) == (20, 10, -10)


def test_reloaded_report_replaces_its_rows(spark, small_dir):
    old = queries.planning_positions(spark, small_dir).select(*POSITION_COLUMNS)
    new = old.withColumn("InventoryOnHand", old["InventoryOnHand"] + 1000)
    merged = merge_planning_snapshots(new, old)
    assert merged.filter("InventoryOnHand < 900").count() == 0


def test_missing_stream_state_stops_the_job(spark, tmp_path):
    source = tmp_path / "in"
    spark.range(3).write.parquet(str(source))
    read = lambda: spark.readStream.schema("id long").parquet(str(source))
    fold = (lambda batch, epoch: batch, lambda rows: rows, ["id"])
    assert fold_stream(read(), str(tmp_path / "a"), str(tmp_path / "check"), *fold).count() == 3
    spark.range(2).write.mode("append").parquet(str(source))
    with pytest.raises(Exception, match="missing"):
        fold_stream(read(), str(tmp_path / "b"), str(tmp_path / "check"), *fold)


def test_a_pack_run_opens_with_the_last_count_before_it(spark):
    """Made-up counts on days 1, 4 and 9; runs on days 4, 8 and, before any count, 0."""
    day = lambda d: dt.date(2026, 3, 10) + dt.timedelta(days=d)
    runs = spark.createDataFrame([(f"r{d}", "RTA", "MPL1", day(d), 5) for d in (4, 8, 0)] + [("other", "RTB", "MPL1", day(4), 1)],
                                 "id string, skuCode string, location string, packDate date, feasiblePackQty long")
    counts = spark.createDataFrame([("RTA", "MPL1", day(d), 100.0 * d) for d in (1, 4, 9)],
                                   "SKUCode string, LocationCode string, Date date, InventoryOnHand double")
    flows = spark.createDataFrame([("RTA", "MPL1", day(9), 0.0, 30.0, 7.0)],
                                  "SKUCode string, LocationCode string, Date date, InventoryOnHand double, Inbound double, Demand double")
    got = {(r.id, (r.date - day(0)).days): r.projectedInventory for r in pack_projection(runs, flows, counts, days=2).collect()}
    assert got == {("r4", 4): 405, ("r4", 5): 405, ("r8", 8): 405, ("r8", 9): 428, ("r0", 0): 5, ("r0", 1): 5, ("other", 4): 1, ("other", 5): 1}
