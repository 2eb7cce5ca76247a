"""The risk trace against its rules applied pair by pair, and how its pairs are made."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from cratewise.operators import dashboard, risk
from cratewise.operators.star import StarSchema


def _tables(seed: int) -> tuple[list, list, list]:
    """Inbound, demand and inventory rows made up for the test; orders share several items and sites."""
    r = random.Random(seed)
    item = lambda: (r.randint(1, 4), r.randint(1, 2))
    inbound = [(r.choice(["P1", "P2", "P3", None]), *item(), r.randint(1, 3), 20260300 + r.randint(1, 9),
                r.choice([90.0, 400.0, 500.0]), r.choice([None, 100.0])) for _ in range(25)]
    demand = [(r.choice(["S1", "S2", "S3", None]), *item(), r.randint(1, 3), 20260300 + r.randint(1, 9),
               r.choice([0.0, 5.0, 7.0]), r.choice([None, 17.0, 18.0, 22.5])) for _ in range(40)]
    stock = [(s, place, 20260301, r.choice([-5.0, -1.0, 3.0])) for s in (1, 2, 3, 4) for place in (1, 2)] * 2
    return inbound, demand, stock


def _star(spark, inbound: list, demand: list, stock: list) -> StarSchema:
    names = lambda key, name, n: spark.range(1, n).select(F.col("id").alias(key), F.concat(F.lit(name), "id").alias(name))
    tables = dict(
        fact_inbound=spark.createDataFrame(inbound, "PONumber string, SKUKey long, LocationKey long, VendorKey long, "
                                                    "DeliveryDateKey int, ExpectedQty double, ReceivedQty double"),
        fact_demand=spark.createDataFrame(demand, "SalesOrderNumber string, SKUKey long, LocationKey long, CustomerKey long, "
                                                  "ShipDateKey int, OutstandingQty double, UnitPrice double"),
        fact_inventory=spark.createDataFrame(stock, "SKUKey long, LocationKey long, DateKey int, NetAvailable double"),
        dim_vendor=names("VendorKey", "VendorName", 4), dim_customer=names("CustomerKey", "CustomerName", 4),
        dim_location=names("LocationKey", "LocationCode", 3),
        dim_product=names("SKUKey", "SKUCode", 5).withColumn("Commodity", F.lit("Pears")))
    return StarSchema(**{f: tables.get(f) for f in StarSchema.__dataclass_fields__})


def _expected(inbound: list, demand: list, stock: list) -> dict:
    best = {}
    for (po, sku, site, vendor, due, expected, received), (so, sku2, site2, customer, ship, qty, price) in itertools.product(inbound, demand):
        short = expected - (received or 0.0)
        net = min(n for s, place, _, n in stock if (s, place) == (sku, site))
        if (sku, site) != (sku2, site2) or short < 100 or net >= 0 or qty <= 0 or ship < due:
            continue
        row = (due, sku, ship, net, -short, -qty, price or 0.0, customer, vendor, site)
        best[po, so] = min(best.get((po, so), row), row)
    return best


def test_one_row_per_pair_of_orders_by_the_first_shared_item(spark):
    for seed in (1, 2, 3):
        tables = _tables(seed)
        found = dashboard.risk_trace(_star(spark, *tables)).collect()
        got = {(r.PONumber, r.SalesOrderNumber): (
            r.DeliveryDateKey, int(r.SKUCode[-1]), r.ShipDateKey, r.NetAvailable, -r.Shortage, -r.OutstandingQty,
            r.UnitPrice or 0.0, int(r.CustomerName[-1]), int(r.VendorName[-1]), int(r.LocationCode[-1])) for r in found}
        assert len(got) == len(found) > 5
        assert got == _expected(*tables)


def test_pairs_are_neither_shuffled_nor_sorted(spark):
    trace = dashboard.risk_trace(_star(spark, *_tables(1)))
    plan = trace._jdf.queryExecution().executedPlan().toString()
    after_join = plan[:plan.index("Join")]
    assert not any(step in after_join for step in ("Exchange", "Sort ", "Window"))


def test_totals_are_those_of_the_trace(spark, monkeypatch):
    totals = [F.sum("Revenue_At_Risk"), *(F.countDistinct(c) + F.max(F.col(c).isNull().cast("int")) for c in ("VendorName", "CustomerName"))]
    for seed, most in ((1, 8), (2, 8), (3, 2), (4, 8)):
        monkeypatch.setattr(risk, "MOST_ITEMS", most)
        star = _star(spark, *_tables(seed))
        assert tuple(risk.risk_totals(star).first()) == tuple(dashboard.risk_trace(star).agg(*totals).first())
