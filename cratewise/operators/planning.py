"""Planning tables derived from the star schema.

Safety stock, customer tiers, missing purchase orders, network shortage alerts with their
customer lines, tiered allocation, alert revenue and the 14-day suggested purchase plan.
Every table is an aggregate or a join keyed by site and commodity (or finer), so the work
spreads over the cluster by those keys. The snapshot date is a one-row aggregate joined
back by equality, which also lets Spark prune the date-partitioned inventory fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cratewise.functions.aggregates import exact_mean, exact_sum, sorted_distinct_join
from cratewise.functions.rounding import round_half_even as rn
from cratewise.functions.rules import (
    LOT_SIZE,
    alert_severity,
    cut_rate,
    lot_up,
    po_severity,
    price_tier,
)
from cratewise.functions.text import date_from_key
from cratewise.operators.star import StarSchema

LEAD_TIME_DAYS = 1.5
MIN_SAFETY_STOCK = 50
HORIZON_DAYS = 14


def mpl_sites(star: StarSchema) -> DataFrame:
    """Planning sites (``LocationType = 'MPL'``): key and code."""
    return star.dim_location.filter(F.col("LocationType") == "MPL").select("LocationKey", "LocationCode")


def snapshot_key(star: StarSchema) -> DataFrame:
    """One row: the latest ``DateKey`` of the whole inventory fact."""
    return star.fact_inventory.agg(F.max("DateKey").alias("SnapshotDate"))


def snapshot_value(star: StarSchema) -> F.Column:
    """The snapshot date key as a scalar subquery.

    Used in a filter on the date-partitioned facts it becomes a partition filter that Spark
    evaluates at run time, so only the snapshot's files are read.
    """
    return star.fact_inventory.select(F.max("DateKey")).scalar()


def open_good_lines(star: StarSchema) -> DataFrame:
    """Open good demand lines of known customers at planning sites, with the site's code."""
    d = star.fact_demand.filter((F.col("SalesType") == "GOOD") & (F.col("OutstandingQty") > 0)
                                & (F.col("CustomerKey") != -1))
    return d.join(mpl_sites(star), "LocationKey")


def open_demand(star: StarSchema) -> DataFrame:
    """Open good demand lines of known customers at planning sites, with labels."""
    return (open_good_lines(star)
            .join(star.dim_product.select("SKUKey", "SKUCode", "ProductDescription", "Commodity"),
                  "SKUKey", "left")
            .join(star.dim_customer.select("CustomerKey", "CustomerName", "ShipToCode"),
                  "CustomerKey", "left")
            .select("report_file", "report_row", "ShipDateKey", "LocationCode", "SKUKey", "SKUCode",
                    "ProductDescription", "Commodity", "CustomerKey", "CustomerName", "ShipToCode",
                    "OutstandingQty", "UnitPrice"))


def latest_supply(star: StarSchema) -> DataFrame:
    """Total supply per planning site and commodity on the snapshot date."""
    inv = (star.fact_inventory.filter(F.col("DateKey") == snapshot_value(star))
           .withColumnRenamed("DateKey", "SnapshotDate"))
    return (inv.join(mpl_sites(star), "LocationKey")
            .join(star.dim_product.select("SKUKey", "Commodity"), "SKUKey")
            .filter(F.col("Commodity").isNotNull())
            .groupBy("LocationCode", "Commodity", "SnapshotDate")
            .agg(exact_sum("TotalSupply").alias("AvailableSupply"))
            .select("LocationCode", "Commodity", F.col("SnapshotDate").cast("int"), "AvailableSupply"))


def safety_stock(star: StarSchema, lead_time: float = LEAD_TIME_DAYS, lot: int = LOT_SIZE,
                 minimum: int = MIN_SAFETY_STOCK) -> DataFrame:
    """Safety stock per planning site and commodity from mean daily good demand.

    The mean runs over days that have demand only. The stock is the lead-time demand
    rounded up to whole lots, never below ``minimum``.
    """
    d = star.fact_demand.filter((F.col("SalesType") == "GOOD") & (F.col("OutstandingQty") > 0))
    daily = (d.join(mpl_sites(star), "LocationKey")
             .join(star.dim_product.select("SKUKey", "Commodity"), "SKUKey")
             .filter(F.col("Commodity").isNotNull())
             .groupBy("LocationCode", "Commodity", "ShipDateKey")
             .agg(exact_sum("OutstandingQty").alias("_day")))
    mean = daily.groupBy("LocationCode", "Commodity").agg(F.avg("_day").alias("_m"))
    return mean.select(
        "LocationCode", "Commodity", rn(F.col("_m"), 1).alias("AvgDailyDemand"),
        F.lit(float(lead_time)).alias("LeadTimeDays"),
        F.greatest(lot_up(F.col("_m") * F.lit(float(lead_time)), lot), F.lit(minimum)).cast("bigint")
        .alias("SafetyStock"))


def customer_tiers(star: StarSchema) -> DataFrame:
    """Tier per customer and commodity from the weighted average price of open good demand."""
    d = star.fact_demand.filter((F.col("SalesType") == "GOOD") & (F.col("OutstandingQty") > 0)
                                & (F.col("UnitPrice") > 0) & (F.col("CustomerKey") != -1))
    agg = (d.join(star.dim_product.select("SKUKey", "Commodity"), "SKUKey")
           .filter(F.col("Commodity").isNotNull())
           .groupBy("CustomerKey", "Commodity")
           .agg(exact_sum("OutstandingQty").alias("_qty"),
                exact_sum(F.col("OutstandingQty") * F.col("UnitPrice")).alias("_rev")))
    price = rn(F.col("_rev") / F.col("_qty"), 2)
    return (agg.join(star.dim_customer.select("CustomerKey", "CustomerName", "ShipToCode"),
                     "CustomerKey", "left")
            .select("CustomerKey", "CustomerName", "ShipToCode", "Commodity",
                    price.alias("AvgUnitPrice"), price_tier(price).alias("Tier"),
                    F.col("_qty").alias("TotalOutstandingQty"),
                    rn(F.col("_rev"), 2).alias("TotalRevenuePotential")))


def missing_pos(star: StarSchema) -> DataFrame:
    """Purchase orders at planning sites that arrived short by the snapshot."""
    ib = star.fact_inbound.filter(F.col("DeliveryDateKey") <= snapshot_value(star))
    ib = ib.withColumn("_recv", F.coalesce(F.col("ReceivedQty"), F.lit(0.0)))
    ib = ib.withColumn("_short", F.col("ExpectedQty") - F.col("_recv")).filter(F.col("_short") > 0)
    lines = (ib.join(mpl_sites(star), "LocationKey")
             .join(star.dim_vendor.select("VendorKey", "VendorName"), "VendorKey", "left")
             .join(star.dim_product.select("SKUKey", "Commodity"), "SKUKey", "left")
             .filter(F.col("PONumber").isNotNull() & F.col("VendorName").isNotNull()))
    agg = (lines.groupBy("PONumber", "VendorName", "LocationCode", "DeliveryDateKey")
           .agg(exact_sum("ExpectedQty").alias("_exp"), exact_sum("_recv").alias("_rec"),
                exact_sum("_short").alias("_sh"), sorted_distinct_join("Commodity").alias("Commodities")))
    fill = F.when(F.col("_exp") != 0, rn(F.col("_rec") / F.col("_exp") * 100, 1)).otherwise(F.lit(0.0))
    return agg.select(
        "PONumber", "VendorName", "LocationCode", date_from_key("DeliveryDateKey").alias("DeliveryDate"),
        rn(F.col("_exp")).cast("bigint").alias("ExpectedQty"),
        rn(F.col("_rec")).cast("bigint").alias("ReceivedQty"),
        rn(F.col("_sh")).cast("bigint").alias("ShortageQty"),
        "Commodities", fill.alias("FillRatePct"), po_severity(F.col("_sh")).alias("Severity"))


def _alerts_unrounded(star: StarSchema, demand: DataFrame | None = None) -> DataFrame:
    """Alerts with the unrounded supply and demand kept alongside (``_supply``, ``_demand``)."""
    supply = latest_supply(star)
    od = open_demand(star) if demand is None else demand
    dem = (od.filter(F.col("Commodity").isNotNull())
           .groupBy("LocationCode", "Commodity").agg(exact_sum("OutstandingQty").alias("_demand")))
    joined = supply.join(dem, ["LocationCode", "Commodity"])
    shortage = rn(F.greatest(F.col("_demand") - F.col("AvailableSupply"), F.lit(0.0)))
    return (joined.withColumn("_shortage", shortage).filter(F.col("_shortage") > 0)
            .select(
                F.concat(F.col("LocationCode"), F.lit("-"), F.regexp_replace("Commodity", " ", ""))
                .alias("AlertID"),
                "LocationCode", "Commodity",
                rn(F.col("AvailableSupply")).cast("bigint").alias("AvailableSupply"),
                rn(F.col("_demand")).cast("bigint").alias("TotalDemand"),
                F.col("_shortage").cast("bigint").alias("Shortage"),
                rn(F.col("_shortage") / F.col("_demand"), 4).alias("FlatCutRate"),
                alert_severity(F.col("_shortage"), F.col("_demand")).alias("Severity"),
                "SnapshotDate",
                F.col("AvailableSupply").alias("_supply"), "_demand"))


ALERT_COLUMNS = ["AlertID", "LocationCode", "Commodity", "AvailableSupply", "TotalDemand", "Shortage",
                 "FlatCutRate", "Severity", "SnapshotDate"]


def network_alerts(star: StarSchema) -> DataFrame:
    """Shortage alerts per planning site and commodity: all open demand against snapshot supply."""
    return _alerts_unrounded(star).select(*ALERT_COLUMNS)


ALERT_CUSTOMER_LABELS = ["AlertID", "LocationCode", "Commodity", "CustomerKey", "CustomerName",
                         "ShipToCode", "ShipDate", "SKUKey", "SKUCode", "ProductDescription",
                         "FlatCutRate"]


def alert_customers(star: StarSchema, alerts: DataFrame | None = None,
                    demand: DataFrame | None = None) -> DataFrame:
    """Each alert's open demand by customer, ship date and item.

    There is at most one alert per site and commodity, so the alerts go to the demand lines and
    the lines are summed before they are shuffled.
    """
    alerts = network_alerts(star) if alerts is None else alerts
    od = open_demand(star) if demand is None else demand
    lines = (od.join(F.broadcast(alerts.select("LocationCode", "Commodity", "AlertID", "FlatCutRate")),
                     ["LocationCode", "Commodity"])
             .withColumn("ShipDate", date_from_key("ShipDateKey")))
    for c in ALERT_CUSTOMER_LABELS:
        lines = lines.filter(F.col(c).isNotNull())
    return (lines.groupBy(*ALERT_CUSTOMER_LABELS)
            .agg(exact_sum("OutstandingQty").alias("_qty"), exact_mean("UnitPrice").alias("_price"))
            .select(*ALERT_CUSTOMER_LABELS[:-1], "FlatCutRate",
                    rn(F.col("_qty")).cast("bigint").alias("OrderedQty"),
                    rn(F.col("_price"), 2).alias("UnitPrice")))


def tier_allocation(alert_lines: DataFrame) -> DataFrame:
    """Tiered cuts per alert line against a flat cut, with revenue saved and best tier.

    Tier 1 keeps its order, Tier 2 is cut at half the flat rate and Tier 3 at double it.
    Supply is deliberately not enforced; the audit reports any excess.
    """
    q, p, f = F.col("OrderedQty"), F.col("UnitPrice"), F.col("FlatCutRate")
    tier = price_tier(p)
    rate = rn(cut_rate(tier, f), 4)
    cut = rn(q * rate).cast("bigint")
    alloc = q - cut
    flat_alloc = rn(q * (F.lit(1.0) - f)).cast("bigint")
    tier_rev = rn(alloc * p, 2)
    flat_rev = rn(flat_alloc * p, 2)
    out = alert_lines.select(
        "*",
        tier.alias("Tier"), rate.alias("CutRate"), cut.alias("SuggestedCut"),
        alloc.alias("SuggestedAlloc"),
        rn(alloc / F.when(q == 0, F.lit(1)).otherwise(q) * 100, 1).alias("FillPct"),
        tier_rev.alias("TierRevenue"), flat_alloc.alias("FlatAlloc"), flat_rev.alias("FlatRevenue"),
        rn(tier_rev - flat_rev, 2).alias("RevenueSaved"))
    customer = ["AlertID", "CustomerKey"]
    best = F.min("Tier").over(Window.partitionBy(*customer)).alias("HighestTier")
    return out.select(*customer, *[c for c in out.columns if c not in customer], best)


def alert_revenue(allocation: DataFrame) -> DataFrame:
    """Tiered, flat and saved revenue per alert, each total rounded on its own."""
    return (allocation.groupBy("AlertID")
            .agg(exact_sum("TierRevenue").alias("_t"), exact_sum("FlatRevenue").alias("_f"),
                 exact_sum("RevenueSaved").alias("_s"))
            .select("AlertID", rn(F.col("_t")).cast("bigint").alias("TotalTierRevenue"),
                    rn(F.col("_f")).cast("bigint").alias("TotalFlatRevenue"),
                    rn(F.col("_s")).cast("bigint").alias("TotalRevenueSaved")))


def pending_inbound_lines(star: StarSchema) -> DataFrame:
    """Inbound lines at planning sites with a positive unreceived quantity (``_pending``)."""
    pending = F.col("ExpectedQty") - F.coalesce(F.col("ReceivedQty"), F.lit(0.0))
    ib = star.fact_inbound.withColumn("_pending", pending).filter(F.col("_pending") > 0)
    return (ib.join(mpl_sites(star), "LocationKey")
            .join(star.dim_product.select("SKUKey", "Commodity"), "SKUKey")
            .filter(F.col("Commodity").isNotNull())
            .join(star.dim_vendor.select("VendorKey", "VendorName"), "VendorKey", "left"))


def pending_inbound_daily(star: StarSchema) -> DataFrame:
    """Unreceived inbound per planning site, commodity and delivery day, with its vendors."""
    return (pending_inbound_lines(star)
            .groupBy("LocationCode", "Commodity", "DeliveryDateKey")
            .agg(exact_sum("_pending").alias("Inbound"),
                 sorted_distinct_join("VendorName").alias("InboundVendors"))
            .select("LocationCode", "Commodity", date_from_key("DeliveryDateKey").alias("DeliveryDate"),
                    "Inbound", "InboundVendors"))


def open_demand_daily(star: StarSchema, demand: DataFrame | None = None) -> DataFrame:
    """Open good demand per planning site, commodity and ship day."""
    od = open_demand(star) if demand is None else demand
    return (od.filter(F.col("Commodity").isNotNull())
            .groupBy("LocationCode", "Commodity", "ShipDateKey")
            .agg(exact_sum("OutstandingQty").alias("Demand"))
            .select("LocationCode", "Commodity", date_from_key("ShipDateKey").alias("ShipDate"), "Demand"))


def suggested_po(star: StarSchema, horizon: int = HORIZON_DAYS, lot: int = LOT_SIZE,
                 alerts: DataFrame | None = None, stock: DataFrame | None = None) -> DataFrame:
    """Project each alert's stock for ``horizon`` days after the snapshot; suggest lots.

    Day one opens at the alert's unrounded supply; each day closes at opening + inbound −
    demand and the next day opens there, even when negative. A negative buffer against
    safety stock suggests a purchase rounded up to whole lots; suggestions are not fed back
    into stock. The running balance is a window partitioned by alert, ``horizon`` rows each.
    """
    alerts = _alerts_unrounded(star) if alerts is None else alerts
    stock = safety_stock(star) if stock is None else stock
    days = alerts.select(
        "AlertID", "LocationCode", "Commodity", "_supply",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_d"),
        date_from_key("SnapshotDate").alias("_snap"))
    days = days.withColumn("Date", F.date_add("_snap", F.col("_d")))
    inbound = pending_inbound_daily(star).withColumnRenamed("DeliveryDate", "Date")
    demand = open_demand_daily(star).withColumnRenamed("ShipDate", "Date")
    grid = (days.join(inbound, ["LocationCode", "Commodity", "Date"], "left")
            .join(demand, ["LocationCode", "Commodity", "Date"], "left")
            .join(stock.select("LocationCode", "Commodity", "SafetyStock"), ["LocationCode", "Commodity"], "left")
            .select("AlertID", "LocationCode", "Commodity", "Date", "_d", "_supply",
                    F.coalesce(F.col("Inbound"), F.lit(0.0)).alias("_in"),
                    F.coalesce(F.col("InboundVendors"), F.lit("")).alias("InboundVendors"),
                    F.coalesce(F.col("Demand"), F.lit(0.0)).alias("_out"),
                    F.coalesce(F.col("SafetyStock"), F.lit(0)).cast("double").alias("_ss")))
    by_alert = Window.partitionBy("AlertID").orderBy("_d")
    upto = by_alert.rowsBetween(Window.unboundedPreceding, 0)
    before = by_alert.rowsBetween(Window.unboundedPreceding, -1)
    flow = F.col("_in") - F.col("_out")
    proj = (grid.withColumn("_end", F.col("_supply") + F.sum(flow).over(upto))
            .withColumn("_open", F.col("_supply") + F.coalesce(F.sum(flow).over(before), F.lit(0.0))))
    buffer = F.col("_end") - F.col("_ss")
    suggestion = F.when(buffer < 0, lot_up(-buffer, lot)).otherwise(F.lit(0))
    return proj.select(
        "AlertID", "LocationCode", "Commodity", "Date",
        rn(F.col("_open")).cast("bigint").alias("OpeningInventory"),
        rn(F.col("_in")).cast("bigint").alias("Inbound"), "InboundVendors",
        rn(F.col("_out")).cast("bigint").alias("Demand"),
        rn(F.col("_end")).cast("bigint").alias("EndInventory"),
        F.col("_ss").cast("bigint").alias("SafetyStock"),
        rn(buffer).cast("bigint").alias("Buffer"),
        suggestion.cast("bigint").alias("SuggestedPOQty"))


def planning_tables(star: StarSchema) -> dict[str, DataFrame]:
    """All eight planning outputs of one star schema, by their published names."""
    demand = open_demand(star)
    alerts_full = _alerts_unrounded(star, demand)
    alerts = alerts_full.select(*ALERT_COLUMNS)
    lines = alert_customers(star, alerts, demand)
    allocation = tier_allocation(lines)
    stock = safety_stock(star)
    return {
        "Intermediate_Safety_Stock": stock,
        "Intermediate_Customer_Tiers": customer_tiers(star),
        "Intermediate_Missing_POs": missing_pos(star),
        "Intermediate_Network_Alerts": alerts,
        "Intermediate_Alert_Customers": lines,
        "Intermediate_Allocation_Engine": allocation,
        "Intermediate_Alert_Revenue": alert_revenue(allocation),
        "Intermediate_Suggested_PO": suggested_po(star, alerts=alerts_full, stock=stock),
    }
