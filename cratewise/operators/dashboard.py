"""Dashboard queries over the star schema.

Each query takes optional ``commodity`` and ``location_code`` filters (exact match; null,
``''`` or ``'all'`` turns a filter off). Filters reach the facts as semi-joins against the
filtered product and location dimensions, so Spark can prune before any aggregation.
Scalar choices (snapshot date, worst item) are one-row aggregates joined back by key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratewise.functions.aggregates import exact_sum, sorted_distinct_join
from cratewise.functions.rounding import round_half_even as rn
from cratewise.functions.rules import TIER_LABELS, cut_rate, po_severity, price_tier
from cratewise.functions.text import date_from_key
from cratewise.operators.keys import rank_within, reliable_checkpoint
from cratewise.operators.risk_links import ITEM, counted_twice, number_of, order_rows, short_items, waiting_orders
from cratewise.operators.star import StarSchema

DEFAULT_TODAY = "2026-03-22"
TRACE_SHARES = 8


def _active(value: str | None) -> bool:
    return value is not None and value != "" and value.lower() != "all"


def slice_fact(fact: DataFrame, star: StarSchema, commodity: str | None = None,
               location_code: str | None = None, sku_col: str = "SKUKey",
               location_col: str = "LocationKey") -> DataFrame:
    """Restrict a fact to one commodity and/or one location code."""
    out = fact
    if _active(commodity):
        keys = star.dim_product.filter(F.col("Commodity") == commodity).select(F.col("SKUKey").alias(sku_col))
        out = out.join(keys, sku_col, "left_semi")
    if _active(location_code):
        keys = (star.dim_location.filter(F.col("LocationCode") == location_code)
                .select(F.col("LocationKey").alias(location_col)))
        out = out.join(keys, location_col, "left_semi")
    return out


def _key_of(day: str | _dt.date | int | None) -> int | None:
    if day is None:
        return None
    if isinstance(day, int):
        return day
    if isinstance(day, str):
        day = _dt.date.fromisoformat(day)
    return day.year * 10000 + day.month * 100 + day.day


def filter_options(star: StarSchema) -> DataFrame:
    """Values each dashboard filter offers: ``(Kind, Value, SortKey)``."""
    def ranked(df: DataFrame, kind: str, *order: str) -> DataFrame:
        # a range-partitioned row number: a large kind (the item list) spreads over tasks
        numbered = rank_within(df.withColumn("Kind", F.lit(kind)), "SortKey", list(order), ["Kind"])
        return numbered.select("Kind", "Value", F.col("SortKey").cast("int"))

    commodities = star.dim_product.filter(F.col("Commodity").isNotNull()).select(
        F.col("Commodity").alias("Value")).distinct()
    locations = star.dim_location.filter(F.col("LocationType").isin("MPL", "DC")).select(
        F.col("LocationCode").alias("Value")).distinct()
    inv_dates = star.fact_inventory.select(F.col("DateKey").alias("k")).distinct()
    del_dates = star.fact_inbound.select(F.col("DeliveryDateKey").alias("k")).distinct()
    short_dates = star.fact_inventory.filter(F.col("NetAvailable") < 0).select(F.col("DateKey").alias("k")).distinct()
    skus = (star.dim_product.filter(F.col("SKUCode").isNotNull())
            .groupBy(F.col("SKUCode").alias("Value")).agg(F.min("Commodity").alias("_c")))

    def as_text(df: DataFrame) -> DataFrame:
        return df.select(F.col("k").cast("string").alias("Value"))

    parts = [
        ranked(commodities, "commodity", "Value"),
        ranked(locations, "location", "Value"),
        ranked(as_text(inv_dates), "inventory_date", "Value"),
        ranked(as_text(del_dates), "delivery_date", "Value"),
        ranked(as_text(short_dates), "shortage_date", "Value"),
        ranked(skus, "sku", F.col("_c").asc_nulls_last(), "Value"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def resolve_snapshot(star: StarSchema, commodity: str | None = None, location_code: str | None = None,
                     today: str | _dt.date = DEFAULT_TODAY, date_key: int | None = None) -> DataFrame:
    """The inventory date to show: requested if present, else latest on or before today, else latest."""
    inv = slice_fact(star.fact_inventory, star, commodity, location_code)
    today_key = _key_of(today)
    requested = F.lit(date_key).cast("int")
    agg = inv.agg(
        F.max(F.when(F.col("DateKey") == requested, F.col("DateKey"))).alias("_req"),
        F.max(F.when(F.col("DateKey") <= F.lit(today_key), F.col("DateKey"))).alias("_past"),
        F.max("DateKey").alias("_last"),
        F.count(F.lit(1)).alias("_n"))
    return agg.filter(F.col("_n") > 0).select(
        F.coalesce("_req", "_past", "_last").cast("int").alias("SnapshotDateKey"))


def peak_shortage_date(star: StarSchema, commodity: str | None = None,
                       location_code: str | None = None) -> DataFrame:
    """The date with the most short positions (earliest on a tie), with that count."""
    inv = slice_fact(star.fact_inventory, star, commodity, location_code)
    per_day = inv.filter(F.col("NetAvailable") < 0).groupBy("DateKey").agg(F.count(F.lit(1)).alias("_n"))
    return per_day.agg(
        F.min_by("DateKey", F.struct(-F.col("_n"), F.col("DateKey"))).cast("int").alias("PeakShortageDateKey"),
        F.coalesce(F.max("_n"), F.lit(0)).cast("bigint").alias("ShortRows"))


def dashboard_kpis(star: StarSchema, commodity: str | None = None, location_code: str | None = None,
                   today: str | _dt.date = DEFAULT_TODAY, date_key: int | None = None) -> DataFrame:
    """Headline supply, demand, net and shortage figures on the resolved snapshot date."""
    inv = slice_fact(star.fact_inventory, star, commodity, location_code)
    resolved = resolve_snapshot(star, commodity, location_code, today, date_key)
    snap = resolved.withColumn("_j", F.lit(1))
    # the resolved date as a scalar subquery prunes the date-partitioned facts at run time
    day = resolved.scalar()
    on_day = inv.filter(F.col("DateKey") == day)
    supply = on_day.agg(exact_sum("TotalSupply").alias("_supply"),
                        F.count_if(F.col("NetAvailable") < 0).alias("shortage_count"))
    dates = inv.agg(F.countDistinct("DateKey").alias("available_dates"))
    dem = slice_fact(star.fact_demand, star, commodity, location_code)
    demand = dem.filter(F.col("ShipDateKey") == day).agg(exact_sum("OutstandingQty").alias("_demand"))
    ib = slice_fact(star.fact_inbound, star, commodity, location_code)
    fill = ib.agg(exact_sum("ExpectedQty").alias("_exp"),
                  exact_sum(F.coalesce(F.col("ReceivedQty"), F.lit(0.0))).alias("_rec"))
    peak = peak_shortage_date(star, commodity, location_code)
    one = [df.withColumn("_j", F.lit(1)) for df in (supply, dates, demand, fill, peak)]
    out = snap
    for df in one:
        out = out.join(df, "_j")  # every side is a single-row aggregate
    s = F.coalesce(F.col("_supply"), F.lit(0.0))
    d = F.coalesce(F.col("_demand"), F.lit(0.0))
    return out.select(
        F.col("SnapshotDateKey").alias("as_of_date"),
        F.col("available_dates").cast("bigint"),
        rn(s).cast("bigint").alias("total_supply"),
        rn(d).cast("bigint").alias("total_demand"),
        rn(s - d).cast("bigint").alias("net_position"),
        F.col("shortage_count").cast("bigint"),
        F.col("PeakShortageDateKey").alias("peak_shortage_date"),
        F.when(F.col("_exp") > 0, rn(F.col("_rec") / F.col("_exp") * 100, 1)).otherwise(F.lit(0.0))
        .alias("inbound_fill_rate_pct"))


def inbound_exceptions(star: StarSchema, commodity: str | None = None, location_code: str | None = None,
                       delivery_date: int | str | None = None, min_variance: float = 1) -> DataFrame:
    """PO-level inbound exceptions on one delivery date (default: the latest with exceptions)."""
    ib = short_inbound_lines(slice_fact(star.fact_inbound, star, commodity, location_code), min_variance)
    if delivery_date is None:
        # a scalar subquery: Spark turns it into a run-time partition filter on the fact
        ib = ib.filter(F.col("DeliveryDateKey") == ib.select(F.max("DeliveryDateKey")).scalar())
    else:
        ib = ib.filter(F.col("DeliveryDateKey") == F.lit(_key_of(delivery_date)))
    return exceptions_by_po(star, ib)


def short_inbound_lines(inbound: DataFrame, min_variance: float = 1) -> DataFrame:
    """Inbound lines short by ``min_variance`` or more, with what arrived and what is missing."""
    return (inbound.withColumn("_rec", F.coalesce(F.col("ReceivedQty"), F.lit(0.0)))
            .withColumn("_var", F.col("ExpectedQty") - F.col("_rec"))
            .filter(F.col("_var") >= F.lit(float(min_variance))))


def exceptions_by_po(star: StarSchema, short: DataFrame) -> DataFrame:
    """One exception per purchase order, vendor, site and delivery date of short inbound lines."""
    lines = (short.join(star.dim_vendor.select("VendorKey", "VendorName"), "VendorKey", "left")
             .join(star.dim_product.select("SKUKey", "SKUCode", "Commodity"), "SKUKey", "left")
             .join(star.dim_location.select("LocationKey", "LocationCode", "LocationType"), "LocationKey", "left"))
    keys = ["PONumber", "VendorName", "LocationCode", "LocationType", "DeliveryDateKey"]
    for k in keys:
        lines = lines.filter(F.col(k).isNotNull())
    agg = lines.groupBy(*keys).agg(
        F.count("SKUCode").alias("Lines"),
        exact_sum("ExpectedQty").alias("ExpectedQty"), exact_sum("_rec").alias("ReceivedQty"),
        exact_sum("_var").alias("Shortage_Variance"), sorted_distinct_join("Commodity").alias("Commodities"))
    fill = F.when(F.col("ExpectedQty") != 0, rn(F.col("ReceivedQty") / F.col("ExpectedQty") * 100, 1))
    return agg.select(*keys, F.col("Lines").cast("bigint"), "ExpectedQty", "ReceivedQty", "Shortage_Variance",
                      "Commodities", F.coalesce(fill, F.lit(0.0)).alias("Fill_Rate_Pct"),
                      po_severity("Shortage_Variance").alias("Severity"))


def supply_demand_trend(star: StarSchema, commodity: str | None = None,
                        location_code: str | None = None) -> DataFrame:
    """Daily supply and net available against daily outstanding demand (all sales types)."""
    inv = (slice_fact(star.fact_inventory, star, commodity, location_code)
           .groupBy("DateKey").agg(exact_sum("TotalSupply").alias("TotalSupply"),
                                   exact_sum("NetAvailable").alias("NetAvailable")))
    dem = (slice_fact(star.fact_demand, star, commodity, location_code)
           .groupBy(F.col("ShipDateKey").alias("DateKey")).agg(exact_sum("OutstandingQty").alias("TotalDemand")))
    both = inv.join(dem, "DateKey", "full")
    date = date_from_key("DateKey")
    net = F.coalesce(F.col("NetAvailable"), F.lit(0.0))
    return both.select(
        F.col("DateKey").cast("int"), date.alias("Date"), F.date_format(date, "MMM dd").alias("Label"),
        F.coalesce(F.col("TotalSupply"), F.lit(0.0)).alias("TotalSupply"), net.alias("NetAvailable"),
        F.coalesce(F.col("TotalDemand"), F.lit(0.0)).alias("TotalDemand"),
        F.when(net < 0, F.lit(1)).otherwise(F.lit(0)).alias("ShortageFlag"))


def worst_position(star: StarSchema, commodity: str | None = None, location_code: str | None = None,
                   sku_key: int | None = None, location_key: int | None = None) -> DataFrame:
    """The item and site with the lowest all-date net available, unless given."""
    inv = slice_fact(star.fact_inventory, star, commodity,
                     location_code if location_key is None else None)
    present = inv.agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 0).select(F.lit(1).alias("_j"))
    if sku_key is not None:
        sku = present.select("_j", F.lit(sku_key).cast("bigint").alias("SKUKey"))
    else:
        totals = inv.groupBy("SKUKey").agg(exact_sum("NetAvailable").alias("_t"))
        sku = totals.agg(F.min_by("SKUKey", F.struct("_t", "SKUKey")).alias("SKUKey")).withColumn("_j", F.lit(1))
        sku = sku.join(present, "_j")
    if location_key is not None:
        return sku.select("SKUKey", F.lit(location_key).cast("bigint").alias("LocationKey"))
    per_loc = (inv.join(F.broadcast(sku.select("SKUKey")), "SKUKey")
               .groupBy("SKUKey", "LocationKey").agg(exact_sum("NetAvailable").alias("_t")))
    return per_loc.groupBy("SKUKey").agg(
        F.min_by("LocationKey", F.struct("_t", "LocationKey")).alias("LocationKey")).select(
        F.col("SKUKey").cast("bigint"), F.col("LocationKey").cast("bigint"))


def sku_allocation(star: StarSchema, targets: DataFrame | None = None) -> DataFrame:
    """Allocate each target item × site's short supply across its customers by tier.

    ``targets`` holds ``(SKUKey, LocationKey)`` pairs; by default the worst position.
    Supply is the pair's net available on the item's latest date at any site, never below 0.
    """
    targets = worst_position(star) if targets is None else targets.select("SKUKey", "LocationKey")
    dem = (star.fact_demand.filter(F.col("OutstandingQty") > 0)
           .join(targets, ["SKUKey", "LocationKey"], "left_semi")
           .join(star.dim_customer.select("CustomerKey", "CustomerName"), "CustomerKey", "left")
           .filter(F.col("CustomerName").isNotNull()))
    rows = (dem.groupBy("SKUKey", "LocationKey", "CustomerName", "UnitPrice", "ShipDateKey")
            .agg(exact_sum("OutstandingQty").alias("OutstandingQty")))
    inv = star.fact_inventory.join(targets.select("SKUKey").distinct(), "SKUKey", "left_semi")
    latest = inv.groupBy("SKUKey").agg(F.max("DateKey").alias("_latest"))
    at_pair = (inv.join(latest, "SKUKey").filter(F.col("DateKey") == F.col("_latest"))
               .join(targets, ["SKUKey", "LocationKey"], "left_semi")
               .groupBy("SKUKey", "LocationKey").agg(exact_sum("NetAvailable").alias("_net")))
    totals = rows.groupBy("SKUKey", "LocationKey").agg(exact_sum("OutstandingQty").alias("_demand"))
    supply = F.greatest(F.coalesce(F.col("_net"), F.lit(0.0)), F.lit(0.0))
    demand = F.col("_demand")
    flat = F.when(demand > 0, F.greatest(demand - supply, F.lit(0.0)) / demand).otherwise(F.lit(0.0))
    tier = price_tier(F.col("UnitPrice"))
    long_tier = (F.when(tier == "Tier 1", F.lit(TIER_LABELS["Tier 1"]))
                 .when(tier == "Tier 2", F.lit(TIER_LABELS["Tier 2"])).otherwise(F.lit(TIER_LABELS["Tier 3"])))
    rate = rn(cut_rate(tier, flat), 4)
    cut = rn(F.col("OutstandingQty") * F.col("Cut_Rate"))
    allocated = (F.col("OutstandingQty") - F.col("Suggested_Cut")).cast("bigint")
    return (rows.join(totals, ["SKUKey", "LocationKey"]).join(at_pair, ["SKUKey", "LocationKey"], "left")
            .withColumn("Priority_Tier", long_tier)
            .withColumn("Cut_Rate", rate)
            .withColumn("Suggested_Cut", cut.cast("bigint"))
            .withColumn("Allocated_Qty", allocated)
            .select("SKUKey", "LocationKey", "CustomerName", "Priority_Tier", "UnitPrice",
                    F.col("ShipDateKey").cast("int"), "OutstandingQty", "Cut_Rate", "Suggested_Cut",
                    "Allocated_Qty",
                    rn(F.col("Allocated_Qty") / F.col("OutstandingQty") * 100, 1).alias("Fill_Rate_Pct")))


def risk_trace(star: StarSchema, commodity: str | None = None, location_code: str | None = None,
               min_shortage: float = 100) -> DataFrame:
    """Short inbound POs → negative stock → customer orders and the revenue they put at risk.

    There is one row per PO × sales order. The pairs are by far the largest part, so they come
    straight out of the join by item and are never shuffled or sorted: each PO's line already
    knows the orders that it shares an earlier item with, and leaves these out. The orders of an
    item are dealt out to ``TRACE_SHARES`` tasks, as a common item has very many pairs.
    """
    inbound, inventory, orders = (slice_fact(f, star, commodity, location_code)
                                  for f in (star.fact_inbound, star.fact_inventory, star.fact_demand))
    lines = reliable_checkpoint(short_items(star, inbound, inventory, min_shortage))
    orders = reliable_checkpoint(waiting_orders(star, orders, lines))
    elsewhere = (counted_twice(star, lines, orders).groupBy("po", *ITEM)
                 .agg(F.collect_list("order").alias("elsewhere")))
    failures = (lines.join(elsewhere, ["po", *ITEM], "left")
                .join(star.dim_product.select("SKUKey", "SKUCode", "Commodity"), "SKUKey", "left")
                .join(star.dim_location.select("LocationKey", "LocationCode"), "LocationKey", "left"))
    tasks = int(star.fact_demand.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [*ITEM, "share"]
    waiting = order_rows(orders).withColumn("share", F.pmod(F.hash("order"), F.lit(TRACE_SHARES)))
    failures = failures.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(TRACE_SHARES - 1))))
    linked = (waiting.repartition(tasks, *keys).join(failures.repartition(tasks, *keys), keys)
              .filter((F.col("DeliveryDateKey") > F.col("Previous")) & (F.col("DeliveryDateKey") <= F.col("ShipDateKey")))
              .filter(F.col("elsewhere").isNull() | ~F.array_contains("elsewhere", F.col("order"))))
    qty = -F.col("Qty")
    return linked.select(
        number_of("po").alias("PONumber"), number_of("order").alias("SalesOrderNumber"), "VendorName",
        F.col("DeliveryDateKey").cast("int"), "Commodity", "LocationCode", "SKUCode", (-F.col("Short")).alias("Shortage"),
        F.col("Net").alias("NetAvailable"), "CustomerName", F.col("ShipDateKey").cast("int"),
        qty.alias("OutstandingQty"), "UnitPrice", price_tier(F.col("UnitPrice")).alias("Tier"),
        rn(qty * F.col("UnitPrice"), 2).alias("Revenue_At_Risk"))
