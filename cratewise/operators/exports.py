"""Exports and digests: alerts as nested JSON records and the daily briefing record."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cratewise.sources.json_records import nest_records

ALERT_ROW_FIELDS = ["CustomerKey", "ShipDate", "SKUKey", "OrderedQty", "Tier", "SuggestedAlloc", "RevenueSaved"]


def alert_records(alerts: DataFrame, allocation: DataFrame) -> DataFrame:
    """One record per alert with its allocation lines nested (ordered by customer, date, item)."""
    header = alerts.select("AlertID", "LocationCode", "Commodity", "Shortage", "Severity")
    return nest_records(header, allocation, ["AlertID"], ALERT_ROW_FIELDS, ["CustomerKey", "ShipDate", "SKUKey"])


def _one(df: DataFrame) -> DataFrame:
    return df.withColumn("_j", F.lit(1))


def daily_briefing(kpis: DataFrame, exceptions: DataFrame, alerts: DataFrame, risk: DataFrame,
                   commodity: str | None = None, location_code: str | None = None, top: int = 5) -> DataFrame:
    """One digest record: filters, KPIs, exception totals and the top shortfalls, alert
    figures and the risk summary. Every part is a one-row aggregate joined on a constant.

    ``alerts`` are alert cards, with the customers and the protected revenue of each alert."""
    filters = kpis.sparkSession.createDataFrame([(commodity, location_code)],
                                                "commodity string, location_code string")
    part_filters = _one(filters.select(F.struct("commodity", "location_code").alias("filters")))
    part_kpis = _one(kpis.select(F.struct(*kpis.columns).alias("kpis")))
    order = [F.desc("Shortage_Variance"), F.col("PONumber"), F.col("VendorName"), F.col("LocationCode")]
    largest = exceptions.orderBy(*order).limit(top).withColumn("place", F.row_number().over(Window.orderBy(*order)))
    exc = _one(exceptions.agg(F.count(F.lit(1)).alias("count"), F.coalesce(F.sum("Shortage_Variance"), F.lit(0.0)).alias("cases")))
    best = _one(largest.agg(F.sort_array(F.collect_list(F.struct("place", F.struct(
        "PONumber", "VendorName", "LocationCode", "Shortage_Variance", "Severity").alias("v")))).alias("_top")))
    part_exc = exc.join(best, "_j").select("_j", F.struct("count", "cases", F.transform("_top", lambda x: x["v"]).alias("top"))
                                           .alias("exceptions"))
    al = alerts.agg(
        F.count(F.lit(1)).alias("count"), F.coalesce(F.sum("Shortage"), F.lit(0)).alias("shortage"),
        F.count_if(F.col("Severity") == "Critical").alias("critical"),
        F.array_sort(F.collect_list(F.struct((-F.col("Shortage")).alias("k"), F.struct(
            "AlertID", "Severity", "AvailableSupply", "TotalDemand", "Shortage", "FlatCutRate", "Customers",
            "Protected").alias("v"))))
        .alias("_all"))
    part_alerts = _one(al.select(F.struct("count", "shortage", "critical",
                                          F.transform("_all", lambda x: x["v"]).alias("alerts")).alias("alerts")))
    part_risk = _one(risk.select(F.struct(*risk.columns).alias("risk")))
    out = part_filters
    for p in (part_kpis, part_exc, part_alerts, part_risk):
        out = out.join(p, "_j", "left")
    return out.drop("_j")
