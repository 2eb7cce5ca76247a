"""A small four-site star schema with known planning results.

Sites 1-4 are planning sites; commodity A is items 1-6, B items 7-10, C items 11-13. Stock
is reported on 2026-03-22 (the snapshot). All names are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from cratewise.operators.star import StarSchema

SNAPSHOT = 20260322
COMMODITY = {**{i: "Alpha" for i in range(1, 7)}, **{i: "Beta" for i in range(7, 11)},
             **{i: "Gamma" for i in range(11, 14)}}
STOCK = {
    1: {1: 80, 2: 70, 3: 70, 4: 80, 5: 50, 6: 50},
    2: {7: 200, 8: 250, 9: 200, 10: 150},
    3: {11: 480, 12: 360, 13: 360},
    4: {1: 300, 2: 200, 4: 200},
}
# (site, day of March, customer, item, cases, price)
DEMAND = [
    (1, 23, 1, 4, 540, 23.2), (1, 23, 1, 6, 180, 24.0), (1, 24, 2, 1, 270, 40.0), (1, 24, 2, 6, 90, 40.0),
    (1, 26, 3, 3, 360, 16.85), (1, 26, 3, 2, 270, 16.5),
    (2, 23, 4, 8, 600, 25.5), (2, 23, 4, 7, 400, 22.0), (2, 25, 5, 8, 960, 19.5), (2, 25, 5, 9, 480, 18.0),
    (2, 27, 6, 10, 960, 16.0),
    (3, 24, 7, 11, 480, 28.5), (3, 24, 7, 12, 240, 26.0), (3, 25, 8, 11, 360, 19.5), (3, 25, 8, 13, 240, 18.75),
    (3, 26, 9, 11, 480, 15.5),
    (4, 23, 3, 4, 270, 16.85), (4, 23, 3, 5, 180, 16.5), (4, 25, 10, 1, 180, 22.0), (4, 25, 10, 2, 90, 20.5),
    (4, 27, 11, 1, 180, 25.0),
]
# (site, day, vendor, item, expected, received)
INBOUND = [
    (1, 18, 1, 4, 480, None), (1, 20, 2, 1, 240, None), (1, 21, 1, 4, 360, None), (1, 25, 1, 4, 600, None),
    (1, 27, 2, 1, 400, None), (1, 18, 1, 4, 600, 600),
    (2, 19, 3, 8, 600, None), (2, 21, 4, 8, 800, None), (2, 24, 4, 8, 500, None), (2, 26, 3, 8, 700, None),
    (2, 19, 4, 8, 500, 500),
    (3, 20, 5, 11, 300, None), (3, 25, 5, 11, 400, None), (3, 27, 5, 11, 350, None), (3, 19, 5, 11, 800, 800),
    (4, 24, 2, 1, 300, None), (4, 26, 1, 4, 250, None), (4, 20, 2, 1, 400, 400),
]


def key(day: int) -> int:
    return 20260300 + day


def demo_star(spark: SparkSession) -> StarSchema:
    products = spark.createDataFrame(
        [(i, f"RTQA{i:05d}", f"FTQA{i:05d}", f"{COMMODITY[i]} - 10lb 20ct No1", COMMODITY[i], 10.0, 20, "No1", "QA")
         for i in range(1, 14)],
        "SKUKey bigint, SKUCode string, FinSKUCode string, ProductDescription string, Commodity string, "
        "PackWeight double, CountCt int, Grade string, ProductGroup string")
    locations = spark.createDataFrame([(i, f"MPL{i}", "MPL", None) for i in range(1, 5)],
                                      "LocationKey bigint, LocationCode string, LocationType string, Region string")
    vendors = spark.createDataFrame([(i, f"V{i:03d}", f"Vendor {i}") for i in range(1, 6)],
                                    "VendorKey bigint, VendorCode string, VendorName string")
    customers = spark.createDataFrame([(i, f"CUST{i:05d}", f"Customer {i}", "GOOD") for i in range(1, 12)],
                                      "CustomerKey bigint, ShipToCode string, CustomerName string, CustomerType string")
    dates = spark.createDataFrame(
        [(key(d), dt.date(2026, 3, d)) for d in range(1, 32)], "DateKey int, Date date")
    inventory = spark.createDataFrame(
        [("plan.xlsm", 4 + 29 * i, SNAPSHOT, item, site, float(q), 0.0, 0.0, 0.0, 0.0, float(q), 0.0, 0.0, 0.0,
          float(q))
         for site, stock in STOCK.items() for i, (item, q) in enumerate(stock.items())],
        "report_file string, StartRow int, DateKey int, SKUKey bigint, LocationKey bigint, InventoryOnHand double, "
        "TransfersInExpected double, TransfersInReceived double, InboundExpected double, InboundReceived double, "
        "TotalSupply double, GoodSalesShipping double, Donations double, TransferShippingOut double, "
        "NetAvailable double")
    demand = spark.createDataFrame(
        [("sales.xlsx", n, key(day), 0, item, site, cust, f"SO-{n:04d}", float(q), float(q), price, False, "GOOD")
         for n, (site, day, cust, item, q, price) in enumerate(DEMAND)],
        "report_file string, report_row int, ShipDateKey int, ReadyDateKey int, SKUKey bigint, LocationKey bigint, "
        "CustomerKey bigint, SalesOrderNumber string, OriginalQty double, OutstandingQty double, UnitPrice double, "
        "AllocatedFlag boolean, SalesType string")
    inbound = spark.createDataFrame(
        [("inbound.xlsm", n, key(day), item, site, vendor, f"PO-{n:04d}", float(exp),
          None if rec is None else float(rec), "Open", None)
         for n, (site, day, vendor, item, exp, rec) in enumerate(INBOUND)],
        "report_file string, report_row int, DeliveryDateKey int, SKUKey bigint, LocationKey bigint, "
        "VendorKey bigint, PONumber string, ExpectedQty double, ReceivedQty double, ReceiptStatus string, "
        "TimeReceived timestamp_ntz")
    transfers = spark.createDataFrame(
        [], "report_file string, StartRow int, ShipDateKey int, SKUKey bigint, OriginLocationKey bigint, "
            "DestLocationKey bigint, TransferQty double")
    return StarSchema(products, locations, vendors, customers, dates, inbound, demand, inventory, transfers)
