"""Who gets which stock: received lots to orders, promise dates for open orders, raw stock to pack orders.

Every list serves one item at one site in a fixed order. Running totals and sorted passes do that
without comparing each order with each lot or delivery, and hold no more than the lots still usable.
"""

from __future__ import annotations

import datetime as _dt
import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cratewise.functions.aggregates import exact_sum
from cratewise.functions.text import date_from_key
from cratewise.operators.dashboard import DEFAULT_TODAY, resolve_snapshot
from cratewise.operators.planning import open_good_lines
from cratewise.operators.star import UNMATCHED, StarSchema, resolve_raw_sku

SHELF_LIFE_DAYS = 10  # of items without a usable shelf life
LONGEST_SHELF_LIFE = 365
NOTHING = 1e-6  # smaller amounts count as 0
TRACE = ("SKUCode string, LocationCode string, LotFile string, LotRow int, PONumber string, DeliveryDate date, "
         "ExpiryDate date, OrderFile string, OrderRow int, SalesOrderNumber string, ShipToCode string, ShipDate date, Qty double")
TRACE_COLUMNS = [c.split()[0] for c in TRACE.split(", ")]
TRACE_TYPES = pa.schema(list(zip(TRACE_COLUMNS, (
    pa.string(), pa.string(), pa.string(), pa.int32(), pa.string(), pa.date32(), pa.date32(),
    pa.string(), pa.int32(), pa.string(), pa.string(), pa.date32(), pa.float64()))))
TRACE_ROWS = 10_000


def known_lines(fact: DataFrame, star: StarSchema) -> DataFrame:
    """A fact's lines with a known item and site, with their codes in place of the keys."""
    return (fact.filter((F.col("SKUKey") != UNMATCHED) & (F.col("LocationKey") != UNMATCHED))
            .join(star.dim_product.select("SKUKey", "SKUCode"), "SKUKey")
            .join(star.dim_location.select("LocationKey", "LocationCode"), "LocationKey"))


def _serve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serve the order lines of sorted lots and order lines, item by item and site by site."""
    place, lots, out = None, [], []  # lots: [expiry, file, row, lot line, what is left of it]
    no_order = (None,) * 5

    def take(lot: dict, order: tuple, qty: float) -> None:
        out.append((*place, lot["file"], lot["row"], lot["number"], lot["day"], lot["expiry"], *order, qty))

    def spoil(day: _dt.date | None) -> None:
        while lots and (day is None or lots[0][0] < day):
            *_, lot, left = heapq.heappop(lots)
            take(lot, no_order, left)

    def written() -> pa.RecordBatch:
        columns = list(zip(*out)) or [()] * len(TRACE_COLUMNS)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, TRACE_TYPES.types)], schema=TRACE_TYPES)

    for batch in batches:
        for line in batch.to_pylist():
            here = line["SKUCode"], line["LocationCode"]
            if here != place:
                spoil(None)
                place = here
            spoil(line["day"])
            if line["expiry"]:
                heapq.heappush(lots, [line["expiry"], line["file"], line["row"], line, line["qty"]])
            else:
                order, need = (line["file"], line["row"], line["number"], line["ship_to"], line["day"]), line["qty"]
                while lots and need >= NOTHING:
                    used = min(need, lots[0][-1])
                    take(lots[0][-2], order, used)
                    need -= used
                    lots[0][-1] -= used
                    if lots[0][-1] < NOTHING:
                        heapq.heappop(lots)
                if need >= NOTHING:
                    out.append((*place, *no_order, *order, need))
            if len(out) >= TRACE_ROWS:
                yield written()
                out.clear()
    spoil(None)
    yield written()


def lot_trace(star: StarSchema, yields: DataFrame) -> DataFrame:
    """Received lots assigned to order lines, first expired first out.

    Orders are served by ship date from the lots of their item and site that are delivered and not
    yet expired on that day. Uncovered rests have no lot, unused rests of lots no order, so each lot's
    rows sum to what was received and each order line's to what was ordered. ``yields`` holds the
    shelf life of items; those without one keep ``SHELF_LIFE_DAYS`` days.
    """
    life = yields.filter(F.col("shelf_life_days").between(1, LONGEST_SHELF_LIFE)).select(
        F.col("item_no").alias("SKUCode"), F.col("shelf_life_days").alias("_life"))
    day = date_from_key("DeliveryDateKey")
    lots = (known_lines(star.fact_inbound.filter(F.col("ReceivedQty") >= NOTHING), star).join(life, "SKUCode", "left")
            .select("SKUCode", "LocationCode", day.alias("day"), F.col("report_file").alias("file"), F.col("report_row").alias("row"),
                    F.date_add(day, F.coalesce("_life", F.lit(SHELF_LIFE_DAYS)) - 1).alias("expiry"),
                    F.col("PONumber").alias("number"), F.lit(None).cast("string").alias("ship_to"), F.col("ReceivedQty").alias("qty")))
    orders = (known_lines(star.fact_demand.filter(F.col("OriginalQty") >= NOTHING), star)
              .join(star.dim_customer.select("CustomerKey", "ShipToCode"), "CustomerKey", "left")
              .select("SKUCode", "LocationCode", date_from_key("ShipDateKey").alias("day"), F.col("report_file").alias("file"),
                      F.col("report_row").alias("row"), F.lit(None).cast("date").alias("expiry"),
                      F.col("SalesOrderNumber").alias("number"), F.col("ShipToCode").alias("ship_to"), F.col("OriginalQty").alias("qty")))
    place = ["SKUCode", "LocationCode"]
    return (lots.unionByName(orders).repartition(*place)
            .sortWithinPartitions(*place, "day", F.col("expiry").isNull(), "file", "row")  # a day's lots before its orders
            .mapInArrow(_serve, TRACE))


def order_promises(star: StarSchema, today: str | _dt.date = DEFAULT_TODAY) -> DataFrame:
    """The first day on which stock and scheduled deliveries cover each coming open order line.

    Supply and demand are running totals of the item and site. Sorted by total, each line's day is
    that of the next supply total, so no line is compared with all deliveries.
    """
    day = resolve_snapshot(star, today=today).scalar()
    amount = lambda c: F.col(c).cast("decimal(38,6)")
    place = ["SKUKey", "LocationKey"]
    stock = (star.fact_inventory.filter(F.col("DateKey") == day).groupBy(*place, F.col("DateKey").alias("_day"))
             .agg(F.greatest(F.sum(amount("TotalSupply")), F.lit(0)).alias("_qty")))
    due = F.col("ExpectedQty") - F.coalesce("ReceivedQty", F.lit(0.0))
    coming = (star.fact_inbound.filter(F.col("DeliveryDateKey") > day).withColumn("_due", due).filter("_due > 0")
              .groupBy(*place, F.col("DeliveryDateKey").alias("_day")).agg(F.sum(amount("_due")).alias("_qty")))
    lines = open_good_lines(star).filter((F.col("ShipDateKey") >= day) & (F.col("SKUKey") != UNMATCHED))
    so_far = Window.partitionBy(*place).rowsBetween(Window.unboundedPreceding, 0)
    supply = (stock.unionByName(coming).withColumn("_total", F.sum("_qty").over(so_far.orderBy("_day")))
              .select(*place, "_total", F.col("_day").cast("int").alias("_day")))
    serving = so_far.orderBy("ShipDateKey", F.col("UnitPrice").desc_nulls_last(), "report_file", "report_row")
    demand = lines.withColumn("_total", F.sum(amount("OutstandingQty")).over(serving) - F.lit(NOTHING).cast("decimal(38,6)"))
    most_first = so_far.orderBy(F.col("_total").desc(), F.col("report_file").isNotNull(), F.col("_day").desc())
    promised = (demand.unionByName(supply, allowMissingColumns=True)
                .withColumn("_promise", F.last("_day", ignorenulls=True).over(most_first)).filter(F.col("report_file").isNotNull()))
    late = F.greatest(F.datediff("PromiseDate", "ShipDate"), F.lit(0))
    return (promised.join(star.dim_product.select("SKUKey", "SKUCode"), "SKUKey")
            .join(star.dim_customer.select("CustomerKey", "ShipToCode"), "CustomerKey", "left")
            .withColumn("ShipDate", date_from_key("ShipDateKey")).withColumn("PromiseDate", date_from_key("_promise"))
            .select("report_file", "report_row", "SalesOrderNumber", "LocationCode", "SKUCode", "ShipToCode", "ShipDate",
                    "OutstandingQty", "PromiseDate", F.when(F.col("PromiseDate").isNotNull(), late).cast("int").alias("DaysLate")))


def pack_release(star: StarSchema, orders: DataFrame, yields: DataFrame, approvals: DataFrame, aliases: DataFrame,
                 today: str | _dt.date = DEFAULT_TODAY) -> DataFrame:
    """Which open production orders the raw stock at their site can pack, approved pack runs first.

    The orders of an item and site draw on its pounds in stock in turn. Without a usable yield
    nothing is said about pounds.
    """
    finite = lambda c: F.col(c).isNotNull() & ~F.isnan(c) & (F.col(c) > 0) & (F.col(c) < float("inf"))
    opened = (orders.filter(F.col("item_no").isNotNull() & F.col("ending_date").isNotNull() & finite("remaining_qty"))
              .select(F.col("prod_order_no").alias("ProdOrderNo"), F.col("item_no").alias("SKUCode"), F.col("location_code").alias("LocationCode"),
                      F.col("ending_date").alias("PackDate"), F.col("remaining_qty").alias("RemainingQty")))
    run = ["SKUCode", "LocationCode", "PackDate"]
    approved = approvals.select(F.col("item_no").alias("SKUCode"), F.col("location_code").alias("LocationCode"),
                                F.col("pack_date").alias("PackDate")).distinct().withColumn("_approved", F.lit(True))
    usable = yields.filter(finite("raw_lbs_per_case") & finite("raw_case_lbs")).select(
        F.col("item_no").alias("SKUCode"), "raw_lbs_per_case", "raw_case_lbs")
    stock = (known_lines(star.fact_inventory.filter(F.col("DateKey") == resolve_snapshot(star, today=today).scalar()), star)
             .groupBy("SKUCode", "LocationCode").agg(exact_sum("InventoryOnHand").alias("_cases")))
    turn = (Window.partitionBy("SKUCode", "LocationCode").orderBy(F.col("Approved").desc(), "PackDate", "ProdOrderNo")
            .rowsBetween(Window.unboundedPreceding, -1))
    pool = F.greatest(F.coalesce("_cases", F.lit(0.0)), F.lit(0.0)) * F.col("raw_case_lbs")
    left = F.greatest(pool - F.coalesce(F.sum("RawLbsRequired").over(turn), F.lit(0.0)), F.lit(0.0))
    return (resolve_raw_sku(opened, aliases).join(approved, run, "left").join(usable, "SKUCode", "left")
            .join(stock, ["SKUCode", "LocationCode"], "left")
            .withColumn("Approved", F.coalesce("_approved", F.lit(False)))
            .withColumn("RawLbsRequired", F.col("RemainingQty") * F.col("raw_lbs_per_case"))
            .withColumn("RawLbsAvailable", F.when(F.col("RawLbsRequired").isNotNull(), left))
            .select("ProdOrderNo", *run, "RemainingQty", "Approved", "RawLbsRequired", "RawLbsAvailable",
                    F.when(F.col("RawLbsRequired").isNotNull(), F.least("RawLbsRequired", "RawLbsAvailable") / F.col("raw_lbs_per_case"))
                    .alias("FeasiblePackQty"),
                    (F.col("RawLbsRequired") - F.col("RawLbsAvailable") > NOTHING).alias("RawConstrained")))
