"""Morning briefings: what each planning site has to look at, all sites in one run.

Every part is computed for all sites together and grouped by site, so the number of Spark jobs does
not grow with the number of sites. A site's own dates count: its snapshot, its latest short delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cratewise.functions.aggregates import exact_sum
from cratewise.functions.rounding import round_half_even as rn
from cratewise.operators.dashboard import DEFAULT_TODAY, exceptions_by_po, short_inbound_lines
from cratewise.operators.planning import alert_customers, mpl_sites, network_alerts
from cratewise.operators.review import alert_drilldown
from cratewise.operators.risk import risk_totals
from cratewise.operators.star import StarSchema

SITE = "LocationKey"


def alert_cards(star: StarSchema) -> DataFrame:
    """Each alert with its number of customers and the revenue that cuts by tier protect."""
    alerts = network_alerts(star)
    lines = alert_customers(star, alerts)
    customers = lines.groupBy("AlertID").agg(F.countDistinct("CustomerKey").alias("Customers"))
    protected = alert_drilldown(lines, alerts).groupBy("AlertID").agg(F.max("Protected").alias("Protected"))
    return (alerts.join(customers, "AlertID", "left").join(protected, "AlertID", "left")
            .select(*alerts.columns, *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("Customers", "Protected"))))


def site_kpis(star: StarSchema, today: str = DEFAULT_TODAY) -> DataFrame:
    """Headline figures of every site with stock figures, on its last stock date up to ``today``, else its last."""
    key = int(today.replace("-", ""))
    stock = star.fact_inventory.groupBy(SITE, "DateKey").agg(
        exact_sum("TotalSupply").alias("supply"), F.count_if(F.col("NetAvailable") < 0).alias("Shortages"))
    dates = stock.groupBy(SITE).agg(
        F.coalesce(F.max(F.when(F.col("DateKey") <= key, F.col("DateKey"))), F.max("DateKey")).alias("DateKey"),
        F.min_by(F.when(F.col("Shortages") > 0, F.col("DateKey")), F.struct(-F.col("Shortages"), "DateKey")).alias("PeakShortageDate"))
    demand = (star.fact_demand.groupBy(SITE, F.col("ShipDateKey").alias("DateKey"))
              .agg(exact_sum("OutstandingQty").alias("demand")))
    fill = star.fact_inbound.groupBy(SITE).agg(
        exact_sum("ExpectedQty").alias("expected"), exact_sum(F.coalesce("ReceivedQty", F.lit(0.0))).alias("received"))
    s, d = F.coalesce("supply", F.lit(0.0)), F.coalesce("demand", F.lit(0.0))
    return (dates.join(stock, [SITE, "DateKey"]).join(demand, [SITE, "DateKey"], "left").join(fill, SITE, "left")
            .select(SITE, F.col("DateKey").cast("int").alias("AsOfDate"), rn(s).cast("bigint").alias("Supply"),
                    rn(d).cast("bigint").alias("Demand"), rn(s - d).cast("bigint").alias("Net"),
                    F.col("Shortages").cast("bigint").alias("Shortages"), F.col("PeakShortageDate").cast("int").alias("PeakShortageDate"),
                    F.when(F.col("expected") > 0, rn(F.col("received") / F.col("expected") * 100, 1)).otherwise(F.lit(0.0))
                    .alias("FillPct")))


def site_exceptions(star: StarSchema, top: int = 5) -> DataFrame:
    """Number and cases of the short purchase orders on each site's latest such day, and the largest."""
    short = short_inbound_lines(star.fact_inbound)
    latest = short.groupBy(SITE).agg(F.max("DeliveryDateKey").alias("DeliveryDateKey"))
    found = exceptions_by_po(star, short.join(latest, [SITE, "DeliveryDateKey"], "left_semi"))
    order = Window.partitionBy("LocationCode").orderBy(F.desc("Shortage_Variance"), "PONumber", "VendorName")
    largest = (found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= top)
               .groupBy("LocationCode").agg(F.sort_array(F.collect_list(F.struct("place", F.struct(
                   "PONumber", "VendorName", "Shortage_Variance", "Severity").alias("row")))).alias("largest")))
    return (found.groupBy("LocationCode").agg(F.count(F.lit(1)).alias("Exceptions"), exact_sum("Shortage_Variance").alias("MissingCases"))
            .join(largest, "LocationCode")
            .select("LocationCode", "Exceptions", "MissingCases", F.transform("largest", lambda x: x["row"]).alias("TopExceptions")))


def site_briefings(star: StarSchema, today: str = DEFAULT_TODAY) -> DataFrame:
    """One row per planning site with stock figures: KPIs, exceptions, alerts and revenue at risk."""
    card = F.struct("Commodity", "Shortage", "Severity", "Customers", "Protected")
    alerts = (alert_cards(star).groupBy("LocationCode")
              .agg(F.sort_array(F.collect_list(F.struct((-F.col("Shortage")).alias("first"), F.col("Commodity").alias("then"),
                                                        card.alias("row")))).alias("cards"))
              .select("LocationCode", F.transform("cards", lambda x: x["row"]).alias("Alerts")))
    risk = risk_totals(star, by_site=True).withColumnsRenamed({"Vendors": "RiskVendors", "Customers": "RiskCustomers"})
    joined = (mpl_sites(star).select(SITE, "LocationCode").join(site_kpis(star, today), SITE).join(risk, SITE, "left")
              .join(site_exceptions(star), "LocationCode", "left").join(alerts, "LocationCode", "left"))
    none = {"Exceptions": F.lit(0).cast("bigint"), "MissingCases": F.lit(0.0), "RevenueAtRisk": F.lit(0.0),
            "RiskVendors": F.lit(0).cast("bigint"), "RiskCustomers": F.lit(0).cast("bigint")}
    none |= {c: F.array().cast(joined.schema[c].dataType) for c in ("TopExceptions", "Alerts")}
    names = ["LocationCode", "AsOfDate", "Supply", "Demand", "Net", "Shortages", "PeakShortageDate", "FillPct", "Exceptions",
             "MissingCases", "TopExceptions", "Alerts", "RevenueAtRisk", "RiskVendors", "RiskCustomers"]
    return joined.select(*(F.coalesce(c, none[c]).alias(c) if c in none else F.col(c) for c in names))
