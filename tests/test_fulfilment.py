"""Lots, promises, pack orders and report changes against brute force or results worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from cratewise.operators import fulfilment as ff
from cratewise.operators import report_changes as rc
from cratewise.operators.planning_report import MEASURES
from cratewise.operators.star import StarSchema
from cratewise.plans import queries

DAY = dt.date(2026, 3, 22)


def day(n):
    return DAY + dt.timedelta(days=n)


def key(n):
    return int(day(n).strftime("%Y%m%d"))


@pytest.fixture(scope="module")
def make_star(spark):
    """Three items at two sites. Lots: (file row, day, item, site, expected, received); orders: (file row,
    day, item, site, ordered, open, price, type); stock: (day, item, site, measures)."""
    def make(lots=(), orders=(), stock=()):
        parts = dict.fromkeys(StarSchema.TABLE_NAMES)
        measures = [(key(d), i, s, *[float(m.get(c, 0)) for c in MEASURES]) for d, i, s, m in stock]
        return StarSchema(**parts | {
            "dim_product": spark.createDataFrame([(1, "RT1", "", ""), (2, "RT2", "", ""), (3, "RT3", "", "")],
                                                 "SKUKey long, SKUCode string, ProductDescription string, Commodity string"),
            "dim_location": spark.createDataFrame([(1, "MPL1", "MPL"), (2, "MPL2", "MPL")], "LocationKey long, LocationCode string, LocationType string"),
            "dim_customer": spark.createDataFrame([(1, "C1")], "CustomerKey long, ShipToCode string"),
            "fact_inventory": spark.createDataFrame(measures, "DateKey int, SKUKey long, LocationKey long, " + ", ".join(f"{m} double" for m in MEASURES)),
            "fact_inbound": spark.createDataFrame([("in", r, key(d), i, s, f"P{r}", e, g) for r, d, i, s, e, g in lots],
                                                  "report_file string, report_row int, DeliveryDateKey int, SKUKey long, LocationKey long, "
                                                  "PONumber string, ExpectedQty double, ReceivedQty double"),
            "fact_demand": spark.createDataFrame([("out", r, key(d), i, s, 1, f"S{r}", q, o, p, t) for r, d, i, s, q, o, p, t in orders],
                                                 "report_file string, report_row int, ShipDateKey int, SKUKey long, LocationKey long, CustomerKey long, "
                                                 "SalesOrderNumber string, OriginalQty double, OutstandingQty double, UnitPrice double, SalesType string")})
    return make


@pytest.fixture(scope="module")
def random_lines():
    rng = random.Random(8)
    lots = [(r, rng.randint(-5, 12), rng.choice([1, 2, 3, -1]), rng.choice([1, 2]), float(rng.randint(0, 60)),
             rng.choice([None, 0.0, 10.5, 25.0, 40.0])) for r in range(120)]
    orders = [(r, rng.randint(-6, 16), rng.choice([1, 2, 3, -1]), rng.choice([1, 2, -1]), rng.choice([None, 0.0, 7.25, 15.0, 30.0]),
               rng.choice([0.0, 5.0, 12.5]), rng.choice([None, 18.0, 22.0]), rng.choice(["GOOD", "DONATE"])) for r in range(150)]
    return lots, orders


def test_lots_serve_orders_first_expired_first_out(spark, make_star, random_lines):
    lots, orders = random_lines
    yields = spark.createDataFrame([("RT1", 3), ("RT2", None), ("RT3", 400)], "item_no string, shelf_life_days int")
    left = {r: got for r, _, i, _, _, got in lots if i > 0 and (got or 0) > 0}
    want = {}
    for r, d, item, site, qty, *_ in sorted(orders, key=lambda x: (x[1], x[0])):
        if item < 0 or site < 0 or not qty:
            continue
        usable = sorted((ld + (3 if item == 1 else 10) - 1, lr) for lr, ld, li, ls, *_ in lots if (li, ls) == (item, site) and lr in left)
        for expiry, lot in usable:
            arrived = next(x[1] for x in lots if x[0] == lot)
            used = min(qty, left[lot])
            if arrived <= d <= expiry and used > 0:
                want[lot, r] = used
                left[lot] -= used
                qty -= used
        if qty:
            want[None, r] = qty
    want |= {(lot, None): rest for lot, rest in left.items() if rest}
    rows = ff.lot_trace(make_star(lots, orders), yields).collect()
    assert {(x.LotRow, x.OrderRow): x.Qty for x in rows} == want and len(rows) == len(want)
    assert all(x.ShipToCode == "C1" for x in rows if x.OrderRow is not None)


def test_promises_are_the_first_covered_day(make_star, random_lines):
    lots, orders = random_lines
    stock = [(0, 1, 1, {"TotalSupply": 20}), (0, 2, 1, {"TotalSupply": -9}), (0, 3, 2, {"TotalSupply": 5}), (0, 3, 2, {"TotalSupply": 4})]
    want = {}
    served = sorted((x for x in orders if x[1] >= 0 and x[2] > 0 and x[3] > 0 and x[5] > 0 and x[7] == "GOOD"),
                    key=lambda x: (x[1], -(x[6] or 0), x[0]))
    for n, (r, d, item, site, _, _, _, _) in enumerate(served):
        needed = sum(x[5] for x in served[:n + 1] if x[2:4] == (item, site))
        for at in range(0, 13):
            supply = max(0, sum(m["TotalSupply"] for _, i, s, m in stock if (i, s) == (item, site)))
            supply += sum(max(0, e - (g or 0)) for _, ld, i, s, e, g in lots if (i, s) == (item, site) and 0 < ld <= at)
            if supply >= needed:
                want[r] = (day(at), max(0, at - d))
                break
        else:
            want[r] = (None, None)
    rows = ff.order_promises(make_star(lots, orders, stock)).collect()
    assert {x.report_row: (x.PromiseDate, x.DaysLate) for x in rows} == want and len(rows) == len(want)


def test_approved_pack_orders_draw_first(spark, make_star):
    star = make_star(stock=[(0, 1, 1, {"InventoryOnHand": 10}), (0, 2, 1, {"InventoryOnHand": -3})])
    nan = float("nan")
    orders = spark.createDataFrame(
        [("A", "FT1", "MPL1", day(1), 6.0), ("B", "RT1", "MPL1", day(2), 4.0), ("C", "RT1", "MPL1", day(1), 3.0), ("D", "RT2", "MPL1", day(1), 1.0),
         ("E", "RT3", "MPL1", day(1), 1.0), ("F", None, "MPL1", day(1), 1.0), ("G", "RT1", "MPL1", None, 1.0), ("H", "RT1", "MPL1", day(1), nan)],
        "prod_order_no string, item_no string, location_code string, ending_date date, remaining_qty double")
    yields = spark.createDataFrame([("RT1", 20.0, 10.0), ("RT2", 5.0, 5.0), ("RT3", 0.0, 5.0)], "item_no string, raw_lbs_per_case double, raw_case_lbs double")
    approvals = spark.createDataFrame([("RT1", "MPL1", day(2))] * 2, "item_no string, location_code string, pack_date date")
    aliases = spark.createDataFrame([("FT1", "RT1")], "FinSKUCode string, _raw string")
    rows = ff.pack_release(star, orders, yields, approvals, aliases).collect()
    # 100 pounds of the first item: 80 for the approved order, the last 20 for one case of the next
    assert {r.ProdOrderNo: (r.SKUCode, r.Approved, *r[6:]) for r in rows} == {
        "B": ("RT1", True, 80.0, 100.0, 4.0, False), "A": ("RT1", False, 120.0, 20.0, 1.0, True), "C": ("RT1", False, 60.0, 0.0, 0.0, True),
        "D": ("RT2", False, 5.0, 0.0, 0.0, True), "E": ("RT3", False, None, None, None, None)}


def test_orders_compare_with_the_previous_report(spark):
    file = lambda n, site="MPL1": f"sales/{site}/{day(n)}.xlsx"
    lines = [(file(0), "S1", "A", 5.0, day(3)), (file(0), "S2", "A", 5.0, day(3)), (file(0), "S3", "A", None, day(3)), (file(0), None, "A", 9.0, day(3)),
             (file(2), "S1", "A", 2.0, day(3)), (file(2), "S1", "A", 3.0, day(4)), (file(2), "S2", "A", 5.0, day(4)), (file(2), "S4", "a", 1.0, day(3)),
             (file(0, "MPL2"), "S9", "A", 1.0, day(3)), ("sales/MPL1/2026-02-30.xlsx", "S8", "A", 1.0, day(3)), ("extra.xlsx", "S8", "A", 1.0, day(3))]
    staged = spark.createDataFrame(lines, "report_file string, SalesOrderNumber string, SKUCode string, OutstandingQty double, ShipmentDate date")
    reports = spark.createDataFrame([(f,) for f in {x[0] for x in lines} | {file(5)}], "report_file string")  # the last one has no usable line
    got = {tuple(r) for r in rc.order_changes(reports, staged).collect()}
    at = lambda n, order, item, *rest: ("MPL1", day(n), order, item, *rest)
    assert got == {
        at(2, "S2", "A", "Changed", 5.0, 5.0, day(3), day(4)), at(2, "S3", "A", "Removed", 0.0, None, day(3), None),
        at(2, "S4", "a", "Added", None, 1.0, None, day(3)), at(5, "S1", "A", "Removed", 5.0, None, day(3), None),
        at(5, "S2", "A", "Removed", 5.0, None, day(4), None), at(5, "S4", "a", "Removed", 1.0, None, day(3), None)}


def test_plans_compare_with_orders(spark, make_star):
    star = make_star(orders=[(1, -1, 1, 1, 30.0, 0.0, None, "GOOD"), (2, -1, 1, 1, None, 0.0, None, "GOOD"), (3, -1, 1, 1, 99.0, 0.0, None, "DONATE")])
    name = lambda n: f"planning/MPL1/{day(n)}.xlsm"
    plans = spark.createDataFrame([(name(-1), "RT1", day(-1), 10.0), (name(-1), "RT1", day(-1), 15.0), (name(-2), "RT1", day(-1), 40.0), (name(-2), "RT2", day(-1), 0.0),
                                   (name(-2), "RT1", day(0), 4.0), (name(0), "RT1", day(1), 9.0), (name(0), "RT1", day(-1), 9.0), ("other.xlsm", "RT1", day(-1), 9.0)],
                                  "report_file string, SKUCode string, SnapshotDate date, GoodSalesShipping double")
    assert {tuple(r) for r in rc.plan_accuracy(star, plans).collect()} == {
        ("MPL1", 0, 1, 25.0, 30.0, 5.0, 5 / 30 * 100), ("MPL1", 1, 2, 40.0, 30.0, 10.0, 10 / 30 * 100), ("MPL1", 2, 1, 4.0, 0.0, 4.0, None)}


def test_short_deliveries_are_foreseen(spark, data_root):
    lines = queries.clean_inbound_report(spark, os.path.join(data_root, "sf0.01")).toPandas().query("ExpectedQty > 0")
    past = lines[(lines.DeliveryDate <= DAY) & lines.ReceivedQty.notna()]
    rate = (past.ReceivedQty < past.ExpectedQty).mean()
    found = queries.short_delivery_risk(spark, os.path.join(data_root, "sf0.01")).toPandas()
    both = found.merge(lines[["report_file", "report_row", "ReceivedQty"]], on=["report_file", "report_row"])
    assert len(both) == len(found) == ((lines.DeliveryDate > DAY) & (lines.DeliveryDate <= day(14))).sum()
    known = both[both.ReceivedQty.notna()]
    short = known.ReceivedQty < known.ExpectedQty
    assert ((known.ShortChance - short) ** 2).mean() <= 1.05 * ((rate - short) ** 2).mean()


def test_vendors_differ_and_no_history_is_no_error(spark):
    schema = ("report_file string, report_row int, PONumber string, VendorCode string, SKUCode string, LocationCode string, DeliveryDate date, "
              "ExpectedQty double, ReceivedQty double")
    line = lambda r, vendor, n, got: ("f", r, "P", vendor, "RT1", "MPL1", day(n), 10.0, got)
    past = [line(i, "AB"[i % 2], -i, 5.0 if i % 2 else 10.0) for i in range(60)]
    coming = [line(100, "A", 1, 0.0), line(101, "B", 14, None), line(102, None, 2, None), line(103, "A", 15, None)]
    chances = lambda rows: {r.report_row: r.ShortChance for r in rc.short_delivery_risk(spark.createDataFrame(rows, schema)).collect()}
    assert chances(past + coming) == pytest.approx({100: 0.25, 101: 0.75, 102: 0.5})
    assert chances(coming) == {100: 0.5, 101: 0.5, 102: 0.5}
