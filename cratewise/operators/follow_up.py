"""Follow-up lists for the people who chase vendors, move stock and mend report exports.

Sums are exact decimals, so a figure near zero does not depend on how the rows were partitioned.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cratewise.functions.aggregates import exact_sum
from cratewise.functions.rounding import round_half_even
from cratewise.functions.text import date_from_key, date_key
from cratewise.operators.dashboard import DEFAULT_TODAY, resolve_snapshot
from cratewise.operators.star import UNMATCHED, StarSchema, vendor_names

SHELF_LIFE_DAYS = 10
FORECAST_DAYS = 14
HISTORY_DAYS = 21
_FILE_NAME = r"^[^/]+/([^/]+)/(\d{4}-\d{2}-\d{2})\.[^/]+$"


def week_start(date) -> F.Column:
    """The Monday of a date's week."""
    return F.date_trunc("week", date).cast("date")


def vendor_fill_scorecard(inbound: DataFrame) -> DataFrame:
    """Received against expected cases per vendor and delivery week, worst fill first.

    Takes staged PO lines. Lines without a vendor code share one row a week. A week without expected
    cases has no fill percentage and ranks last.
    """
    received = F.coalesce("ReceivedQty", F.lit(0.0))
    weekly = (inbound.groupBy(week_start("DeliveryDate").alias("WeekStart"), "VendorCode")
              .agg(F.count(F.lit(1)).alias("Lines"), F.count_if(F.col("ReceivedQty").isNull()).alias("OpenLines"),
                   exact_sum(F.coalesce("ExpectedQty", F.lit(0.0))).alias("ExpectedQty"),
                   exact_sum(received).alias("ReceivedQty")))
    fill = F.when(F.col("ExpectedQty") > 0, round_half_even(F.col("ReceivedQty") / F.col("ExpectedQty") * 100, 1))
    worst_first = Window.partitionBy("WeekStart").orderBy(
        F.col("FillPct").asc_nulls_last(), F.col("Missing").desc(), F.col("VendorCode").asc_nulls_last())
    return (weekly.join(vendor_names(inbound), "VendorCode", "left")
            .withColumn("Missing", F.col("ExpectedQty") - F.col("ReceivedQty")).withColumn("FillPct", fill)
            .select("WeekStart", "VendorCode", "VendorName", "Lines", "OpenLines", "ExpectedQty", "ReceivedQty",
                    "Missing", "FillPct", F.row_number().over(worst_first).alias("Rank")))


def stock_risk(star: StarSchema, today: str | _dt.date = DEFAULT_TODAY, days: int = SHELF_LIFE_DAYS) -> DataFrame:
    """Which items run out at which site within their shelf life, and which outlive it.

    Follows each item's stock from the snapshot date over ``days`` days. A day without a position
    moves nothing; without all days known, nothing is said about left-over stock.
    """
    snapshot = resolve_snapshot(star, today=today)
    first = snapshot.scalar()
    last = snapshot.select(date_key(F.date_add(date_from_key("SnapshotDateKey"), days - 1))).scalar()
    into = F.col("InboundExpected") + F.col("TransfersInExpected")
    out = F.col("GoodSalesShipping") + F.col("Donations") + F.col("TransferShippingOut")
    daily = (star.fact_inventory.filter((F.col("DateKey") >= first) & (F.col("DateKey") <= last))
             .filter((F.col("SKUKey") != UNMATCHED) & (F.col("LocationKey") != UNMATCHED))
             .groupBy("SKUKey", "LocationKey", "DateKey")
             .agg(exact_sum("InventoryOnHand").alias("_hand"), exact_sum(into).alias("_in"), exact_sum(out).alias("_out"))
             .withColumn("_start", F.when(F.col("DateKey") == first, F.col("_hand"))))
    so_far = Window.partitionBy("SKUKey", "LocationKey").orderBy("DateKey")
    moved = F.coalesce("_start", F.lit(0.0)) + F.col("_in") - F.col("_out")
    per_item = (daily.withColumn("_stock", F.sum(moved.cast("decimal(38,6)")).over(so_far))
                .groupBy("SKUKey", "LocationKey")
                .agg(F.max("_start").alias("OnHand"), F.count(F.lit(1)).cast("int").alias("KnownDays"),
                     date_from_key(F.min(F.when(F.col("_stock") < 0, F.col("DateKey")))).alias("RunOutDate"),
                     exact_sum("_out").alias("_out"))
                .filter(F.col("OnHand").isNotNull()))
    known = F.col("KnownDays") == days
    risk = (F.when(F.col("RunOutDate").isNotNull(), "Shortage").when(~known, "Unknown")
            .when(F.col("Leftover") > 0, "Over-supply").otherwise("Balanced"))
    return (per_item.withColumn("Leftover", F.when(known, F.greatest(F.col("OnHand") - F.col("_out"), F.lit(0.0))))
            .join(star.dim_product.select("SKUKey", "SKUCode"), "SKUKey")
            .join(star.dim_location.select("LocationKey", "LocationCode"), "LocationKey")
            .select("SKUCode", "LocationCode", "OnHand", "KnownDays", "RunOutDate", "Leftover", risk.alias("Risk")))


def transfer_plan(star: StarSchema, today: str | _dt.date = DEFAULT_TODAY) -> DataFrame:
    """Cover each item's short sites from sites with spare stock on the snapshot date.

    The largest shortage is served first, from the largest spare stock first. What no site can
    cover is a row without a sender.
    """
    sites = star.dim_location.filter(F.col("LocationType") == "MPL").select("LocationKey", "LocationCode")
    net = (star.fact_inventory.filter(F.col("DateKey") == resolve_snapshot(star, today=today).scalar())
           .filter(F.col("SKUKey") != UNMATCHED).join(sites, "LocationKey")
           .groupBy("SKUKey", "LocationCode").agg(F.sum(F.col("NetAvailable").cast("decimal(38,6)")).alias("_net")))
    return (match_spare_stock(net.join(star.dim_product.select("SKUKey", "SKUCode"), "SKUKey"))
            .select("SKUCode", "FromLocationCode", "ToLocationCode", "Qty"))


def match_spare_stock(net: DataFrame) -> DataFrame:
    """Match shortages (negative ``_net``) with spare stock per ``SKUCode``.

    Shortages laid end to end in serving order, and spare stock likewise, cut one line into
    stretches; each stretch has one receiver and at most one sender. So no pair of sites is
    compared.
    """
    short = F.col("_net") < 0
    serving = Window.partitionBy("SKUCode", short).orderBy(F.abs("_net").desc(), "LocationCode")
    ends = (net.filter(F.col("_net") != 0)
            .withColumn("_end", F.sum(F.abs("_net")).over(serving.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("SKUCode", "_end")
            .agg(F.max(F.when(short, F.col("LocationCode"))).alias("_to"),
                 F.max(F.when(~short, F.col("LocationCode"))).alias("_from")))
    back = Window.partitionBy("SKUCode").orderBy(F.col("_end").desc())
    return (ends.select("SKUCode", F.last("_from", ignorenulls=True).over(back).alias("FromLocationCode"),
                        F.last("_to", ignorenulls=True).over(back).alias("ToLocationCode"),
                        (F.col("_end") - F.coalesce(F.lead("_end").over(back), F.lit(0))).cast("double").alias("Qty"))
            .filter(F.col("ToLocationCode").isNotNull()))


def donation_trend(star: StarSchema) -> DataFrame:
    """Donated cases a day per site, commodity and week, and whether they rose since the week before."""
    rows = (star.fact_inventory.filter(F.col("LocationKey") != UNMATCHED)
            .join(star.dim_product.filter(F.col("Commodity").isNotNull()).select("SKUKey", "Commodity"), "SKUKey")
            .groupBy("LocationKey", "Commodity", "DateKey")
            .agg(exact_sum("Donations").alias("_donated"), exact_sum("GoodSalesShipping").alias("_shipped")))
    weekly = (rows.join(star.dim_location.select("LocationKey", "LocationCode"), "LocationKey")
              .groupBy("LocationCode", "Commodity", week_start(date_from_key("DateKey")).alias("WeekStart"))
              .agg(exact_sum("_donated").alias("Donated"), exact_sum("_shipped").alias("Shipped"),
                   F.count(F.lit(1)).cast("int").alias("Days")))
    moved = F.col("Donated") + F.col("Shipped")
    earlier = Window.partitionBy("LocationCode", "Commodity").orderBy("WeekStart")
    return (weekly.withColumn("PerDay", F.col("Donated") / F.col("Days"))
            .withColumn("DonatedPct", F.when(moved != 0, F.col("Donated") / moved * 100).otherwise(F.lit(0.0)))
            .withColumn("Change", F.col("PerDay") - F.lag("PerDay").over(earlier))
            .withColumn("Rising", F.coalesce(F.col("Change") > 0, F.lit(False))))


def quarantine_trend(lines: DataFrame) -> DataFrame:
    """Share of rejected rows per report, site and day, beside that of the site's previous report.

    ``lines`` holds ``Report``, ``report_file``, ``Total`` and ``Rejected``. Files not named
    ``<report>/<site>/<yyyy-mm-dd>.<extension>`` share one row per report without site and day.
    """
    day = F.try_to_date(F.nullif(F.regexp_extract("report_file", _FILE_NAME, 2), F.lit("")), "yyyy-MM-dd")
    site = F.when(F.col("ReportDay").isNotNull(), F.regexp_extract("report_file", _FILE_NAME, 1))
    earlier = Window.partitionBy("Report", "Site").orderBy("ReportDay")
    return (lines.withColumn("ReportDay", day).withColumn("Site", site).groupBy("Report", "Site", "ReportDay")
            .agg(F.sum("Total").alias("Total"), F.sum("Rejected").alias("Rejected"))
            .withColumn("RejectedPct", F.col("Rejected") / F.col("Total") * 100)
            .withColumn("PreviousPct", F.lag("RejectedPct").over(earlier)))


def demand_forecast(star: StarSchema, today: str | _dt.date = DEFAULT_TODAY) -> DataFrame:
    """Ordered good cases expected per planning site, commodity and day for the coming 14 days.

    The site and commodity's daily mean of the last 21 days, moved half way to how the whole network's
    orders of that weekday compare with its daily mean: three weeks say little about a weekday. Orders
    that ship after ``today`` have no influence.
    """
    end = F.lit(today).cast("date")
    sites = star.dim_location.filter(F.col("LocationCode").startswith("MPL")).select("LocationKey", "LocationCode")
    products = star.dim_product.filter(F.col("Commodity").isNotNull()).select("SKUKey", "Commodity")
    daily = (star.fact_demand.filter(F.col("SalesType") == "GOOD")
             .filter((F.col("ShipDateKey") > date_key(F.date_sub(end, HISTORY_DAYS))) & (F.col("ShipDateKey") <= date_key(end)))
             .join(sites, "LocationKey").join(products, "SKUKey")
             .groupBy("LocationCode", "Commodity", date_from_key("ShipDateKey").alias("Date"))
             .agg(exact_sum(F.coalesce("OriginalQty", F.lit(0.0))).alias("_cases")))
    means = (daily.groupBy("LocationCode", "Commodity").agg((exact_sum("_cases") / HISTORY_DAYS).alias("_mean"))
             .filter(F.col("_mean") > 0))
    # three whole weeks: every weekday counts for a seventh of the days; at most seven rows
    weekdays = daily.groupBy(F.weekday("Date").alias("_weekday")).agg(exact_sum("_cases").alias("_cases"))
    weekdays = weekdays.select("_weekday", (F.col("_cases") * 7 / F.sum("_cases").over(Window.partitionBy())).alias("_index"))
    dates = F.explode(F.sequence(F.date_add(end, 1), F.date_add(end, FORECAST_DAYS)))
    forecast = F.greatest(F.col("_mean") * (F.coalesce("_index", F.lit(0.0)) + 1) / 2, F.lit(0.0))
    return (means.withColumn("Date", dates).withColumn("_weekday", F.weekday("Date"))
            .join(weekdays, "_weekday", "left").select("LocationCode", "Commodity", "Date", forecast.alias("Forecast")))
