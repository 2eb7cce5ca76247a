"""Review-screen calculations: alert drill-down, cards, outlook, overrides and roll-ups.

These are the figures planners see while reviewing alerts. Screen figures round half up
(``floor(x + 0.5)``). Per-alert and per-customer totals are aggregates joined back to the
lines, never windows over a whole alert, so a large customer spreads across tasks.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cratewise.functions.aggregates import exact_sum
from cratewise.functions.rounding import round_half_up as rj
from cratewise.functions.rules import cut_rate, price_tier

LINE_KEY = ["AlertID", "CustomerKey", "ShipDate", "SKUKey"]


def alert_drilldown(lines: DataFrame, alerts: DataFrame) -> DataFrame:
    """Each alert's demand, shortage and tiered allocation as the review screen computes it.

    ``lines`` are alert customer lines; ``alerts`` supplies ``AvailableSupply`` per alert.
    """
    per_alert = (lines.groupBy("AlertID").agg(exact_sum("OrderedQty").alias("_d"))
                 .join(alerts.select("AlertID", "AvailableSupply"), "AlertID")
                 .select("AlertID",
                         F.greatest(F.col("_d") - F.col("AvailableSupply"), F.lit(0.0)).alias("Shortage"),
                         F.when(F.col("_d") > 0,
                                F.greatest(F.col("_d") - F.col("AvailableSupply"), F.lit(0.0)) / F.col("_d"))
                         .otherwise(F.lit(0.0)).alias("FlatRate")))
    q, p = F.col("OrderedQty"), F.col("UnitPrice")
    tier = price_tier(p)
    rows = (lines.join(per_alert, "AlertID")
            .withColumn("Tier", tier)
            .withColumn("Cut", rj(q * cut_rate(tier, F.col("FlatRate"))).cast("bigint"))
            .withColumn("Alloc", q - F.col("Cut")))
    customer = rows.groupBy("AlertID", "CustomerKey").agg(
        F.sum("OrderedQty").alias("CustomerDemand"), F.sum("Alloc").alias("CustomerAlloc"),
        F.min("Tier").alias("BestTier"))
    revenue = rows.groupBy("AlertID").agg(
        exact_sum(rj(q * (F.lit(1.0) - F.col("FlatRate"))) * p).alias("_flat"),
        exact_sum(F.col("Alloc") * p).alias("_tier"))
    revenue = revenue.select(
        "AlertID",
        rj(F.coalesce(F.col("_flat"), F.lit(0.0))).cast("bigint").alias("FlatRevenue"),
        rj(F.coalesce(F.col("_tier"), F.lit(0.0))).cast("bigint").alias("TierRevenue"),
        rj(F.coalesce(F.col("_tier"), F.lit(0.0)) - F.coalesce(F.col("_flat"), F.lit(0.0)))
        .cast("bigint").alias("Protected"))
    return (rows.join(customer, ["AlertID", "CustomerKey"]).join(revenue, "AlertID")
            .select(*LINE_KEY, "Cut", F.col("Alloc").cast("bigint"), F.col("CustomerDemand").cast("bigint"),
                    F.col("CustomerAlloc").cast("bigint"), "BestTier", "Shortage", "FlatRate",
                    "FlatRevenue", "TierRevenue", "Protected"))


def alert_overview(alerts: DataFrame, lines: DataFrame, missing: DataFrame) -> DataFrame:
    """One card per alert: coverage, gap, customers and missing POs at the same site."""
    customers = lines.groupBy("AlertID").agg(F.countDistinct("CustomerKey").alias("Customers"))
    pos = missing.groupBy("LocationCode").agg(F.count(F.lit(1)).alias("MissingPOs"),
                                              F.sum("ExpectedQty").alias("MissingExpected"))
    coverage = F.when(F.col("TotalDemand") > 0,
                      F.least(rj(F.col("AvailableSupply") / F.col("TotalDemand") * 100), F.lit(100)))
    return (alerts.join(customers, "AlertID", "left").join(pos, "LocationCode", "left")
            .select("AlertID", F.coalesce(coverage, F.lit(0)).cast("bigint").alias("CoveragePct"),
                    F.col("Shortage").cast("bigint").alias("Gap"),
                    F.coalesce(F.col("Customers"), F.lit(0)).cast("bigint").alias("Customers"),
                    F.coalesce(F.col("MissingPOs"), F.lit(0)).cast("bigint").alias("MissingPOs"),
                    F.coalesce(F.col("MissingExpected"), F.lit(0)).cast("bigint").alias("MissingExpected")))


def inventory_outlook(alerts: DataFrame, lines: DataFrame, pending_lines: DataFrame,
                      stock: DataFrame) -> DataFrame:
    """Running stock and safety buffer per alert on days with a shipment or a delivery.

    ``pending_lines`` are unreceived inbound lines (``LocationCode, Commodity,
    DeliveryDateKey, VendorName, _pending``); only deliveries after the snapshot count.
    """
    demand = lines.groupBy("AlertID", F.col("ShipDate").alias("Date")).agg(
        exact_sum("OrderedQty").alias("Demand"))
    sites = alerts.select("AlertID", "LocationCode", "Commodity", "SnapshotDate")
    inbound = (pending_lines.join(sites, ["LocationCode", "Commodity"])
               .filter(F.col("DeliveryDateKey") > F.col("SnapshotDate"))
               .groupBy("AlertID", F.to_date(F.col("DeliveryDateKey").cast("string"), "yyyyMMdd").alias("Date"))
               .agg(exact_sum("_pending").alias("Inbound"),
                    F.array_join(F.array_sort(F.collect_list("VendorName")), ", ").alias("Vendors")))
    days = demand.join(inbound, ["AlertID", "Date"], "full")
    base = (days.join(alerts.select("AlertID", "LocationCode", "Commodity", "AvailableSupply"), "AlertID")
            .join(stock.select("LocationCode", "Commodity", "SafetyStock"), ["LocationCode", "Commodity"], "left"))
    running = Window.partitionBy("AlertID").orderBy("Date").rowsBetween(Window.unboundedPreceding, 0)
    inb = F.coalesce(F.col("Inbound"), F.lit(0.0))
    dem = F.coalesce(F.col("Demand"), F.lit(0.0))
    ss = F.coalesce(F.col("SafetyStock"), F.lit(0)).cast("double")
    out = base.withColumn("Stock", F.col("AvailableSupply") + F.sum(inb - dem).over(running))
    buffer = F.col("Stock") - ss
    status = (F.when(F.col("Stock") < 0, F.lit("stockout")).when(buffer < 0, F.lit("below safety"))
              .when(buffer < ss * 0.5, F.lit("low")).otherwise(F.lit("healthy")))
    return out.select("AlertID", "Date", inb.alias("Inbound"), dem.alias("Demand"),
                      F.coalesce(F.col("Vendors"), F.lit("")).alias("Vendors"), F.col("Stock").cast("double"),
                      buffer.cast("double").alias("Buffer"), status.alias("Status"))


def latest_overrides(overrides: DataFrame) -> DataFrame:
    """The latest edit per allocation line (greatest ``edited_at``, then ``override_id``).

    Codes are trimmed, case kept; a delivery repeated with the same id counts once.
    """
    clean = overrides.dropDuplicates(["override_id"]).select(
        F.trim("alert_id").alias("AlertID"), F.trim("ship_to_code").alias("ShipToCode"),
        F.trim("sku_code").alias("SKUCode"), F.col("ship_date").alias("ShipDate"),
        "final_qty", "edited_at", "override_id")
    order = F.struct("edited_at", "override_id")
    return clean.groupBy("AlertID", "ShipToCode", "SKUCode", "ShipDate").agg(
        F.max_by("final_qty", order).alias("_override"), F.count(F.lit(1)).alias("_edits"))


def apply_overrides(allocation: DataFrame, overrides: DataFrame) -> DataFrame:
    """Final quantities: the latest planner override clamped to 0..ordered, else the suggestion."""
    latest = latest_overrides(overrides)
    joined = allocation.join(latest, ["AlertID", "ShipToCode", "SKUCode", "ShipDate"], "left")
    q = F.col("OrderedQty")
    o = F.col("_override")
    clamped = F.when(o.isNotNull(), F.least(F.greatest(o, F.lit(0.0)), q.cast("double")))
    final = F.coalesce(clamped, F.col("SuggestedAlloc").cast("double"))
    return joined.select(
        *LINE_KEY, q.alias("OrderedQty"), F.col("SuggestedAlloc"), final.alias("FinalQty"),
        o.isNotNull().alias("Edited"),
        F.when(q > 0, rj(final / q * 100)).otherwise(F.lit(0)).cast("bigint").alias("FillPct"),
        (final * F.col("UnitPrice")).alias("ActualRevenue"))


def fill_colour(pct: F.Column) -> F.Column:
    """green at 90% or more, amber at 60% or more, else red."""
    return F.when(pct >= 90, F.lit("green")).when(pct >= 60, F.lit("amber")).otherwise(F.lit("red"))


def allocation_rollup(final: DataFrame) -> DataFrame:
    """Totals per alert × customer and per alert (``CustomerKey`` null), with fill bands."""
    agg = (final.rollup("AlertID", "CustomerKey")
           .agg(F.count(F.lit(1)).alias("Lines"), F.sum("OrderedQty").alias("Ordered"),
                F.sum(F.col("OrderedQty") - F.col("SuggestedAlloc")).alias("SuggestedCut"),
                exact_sum("FinalQty").alias("Final"))
           .filter(F.col("AlertID").isNotNull()))
    pct = F.when(F.col("Ordered") > 0, rj(F.col("Final") / F.col("Ordered") * 100)).otherwise(F.lit(0))
    return agg.select("AlertID", "CustomerKey", F.col("Lines").cast("bigint"), F.col("Ordered").cast("bigint"),
                      F.col("SuggestedCut").cast("bigint"), "Final", pct.cast("bigint").alias("FillPct"),
                      fill_colour(pct).alias("Band"))


def ship_urgency(lines: DataFrame, today: str | _dt.date = "2026-03-22") -> DataFrame:
    """Days from ``today`` to each line's shipment, with a label and a near flag."""
    days = F.datediff(F.col("ShipDate"), F.to_date(F.lit(str(today))))
    label = (F.when(days == 0, F.lit("Ships today")).when(days == 1, F.lit("Ships tomorrow"))
             .when(days.isNotNull(), F.concat(F.lit("Ships in "), days.cast("string"), F.lit("d"))))
    return lines.select(*LINE_KEY, days.cast("int").alias("Days"), label.alias("Label"),
                        (days <= 3).alias("Near"))


def search_exceptions(exceptions: DataFrame, text: str | None) -> DataFrame:
    """Exceptions whose PO, vendor, site or commodities contain ``text`` (case ignored)."""
    if text is None or text.strip() == "":
        return exceptions
    needle = F.lower(F.lit(text))
    hit = None
    for c in ["PONumber", "VendorName", "LocationCode", "Commodities"]:
        h = F.coalesce(F.lower(F.col(c)).contains(needle), F.lit(False))
        hit = h if hit is None else hit | h
    return exceptions.filter(hit)


def risk_summary(trace: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Revenue at risk and the number of vendors and customers the trace touches.

    A null name counts as one more name. ``approximate`` uses HyperLogLog counts
    (relative standard deviation ``rsd``) for a fast tile; revenue stays exact.
    """
    def distinct(c: str) -> F.Column:
        base = F.approx_count_distinct(c, rsd) if approximate else F.countDistinct(c)
        return (base + F.max(F.when(F.col(c).isNull(), F.lit(1)).otherwise(F.lit(0)))).cast("bigint")

    agg = trace.agg(F.coalesce(exact_sum("Revenue_At_Risk"), F.lit(0.0)).alias("RevenueAtRisk"),
                    distinct("VendorName").alias("Vendors"), distinct("CustomerName").alias("Customers"))
    return agg.select("RevenueAtRisk", F.coalesce("Vendors", F.lit(0)).cast("bigint").alias("Vendors"),
                      F.coalesce("Customers", F.lit(0)).cast("bigint").alias("Customers"))
