"""What successive daily reports tell: changed orders, how good the plans were, and which deliveries
will be short."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cratewise.functions.aggregates import exact_sum
from cratewise.functions.text import date_from_key
from cratewise.operators.dashboard import DEFAULT_TODAY
from cratewise.operators.fulfilment import known_lines
from cratewise.operators.star import StarSchema

RISK_DAYS = 14
PRIOR_LINES = 30  # how many past lines the network's share of short lines counts for beside a vendor's own


def report_of(kind: str, extension: str) -> tuple[Column, Column]:
    """Site and day of the reports named ``<kind>/<site>/<yyyy-mm-dd>.<extension>``; else no day."""
    name = rf"^{kind}/([^/]+)/(\d{{4}}-\d{{2}}-\d{{2}})\.{extension}$"
    part = lambda i: F.nullif(F.regexp_extract("report_file", name, i), F.lit(""))
    return part(1).alias("Site"), F.try_to_date(part(2), "yyyy-MM-dd").alias("ReportDay")


def order_changes(reports: DataFrame, lines: DataFrame) -> DataFrame:
    """What changed on customer orders from one daily sales report of a site to the next.

    ``reports`` lists all report files, also those without a usable line; ``lines`` holds the staged
    lines of every report. Each line total stands once for its own report and once, as the earlier
    state, for the site's next report; the two meet in one grouping.
    """
    days = reports.select(*report_of("sales", "xlsx")).filter("ReportDay is not null").distinct()
    by_day = Window.partitionBy("Site").orderBy("ReportDay")
    days = days.select("Site", "ReportDay", F.lag("ReportDay").over(by_day).isNull().alias("_first"), F.lead("ReportDay").over(by_day).alias("_next"))
    totals = (lines.filter("SalesOrderNumber is not null").select("*", *report_of("sales", "xlsx")).filter("ReportDay is not null")
              .groupBy("Site", "ReportDay", "SalesOrderNumber", "SKUCode")
              .agg(exact_sum(F.coalesce("OutstandingQty", F.lit(0.0))).alias("qty"), F.min("ShipmentDate").alias("day"))
              .join(days, ["Site", "ReportDay"]))
    state = F.struct("qty", "day")
    # one row for the line's own report, one for the next
    sides = F.explode(F.array(
        F.struct(F.when(~F.col("_first"), F.col("ReportDay")).alias("at"), F.lit(None).cast("struct<qty:double,day:date>").alias("old"), state.alias("new")),
        F.struct(F.col("_next").alias("at"), state.alias("old"), F.lit(None).cast("struct<qty:double,day:date>").alias("new"))))
    both = (totals.withColumn("_side", sides).filter("_side.at is not null")
            .groupBy("Site", F.col("_side.at").alias("ReportDay"), "SalesOrderNumber", "SKUCode")
            .agg(F.max("_side.old").alias("old"), F.max("_side.new").alias("new")))
    change = F.when(F.col("old").isNull(), "Added").when(F.col("new").isNull(), "Removed").otherwise("Changed")
    return both.filter("not (old <=> new)").select(
        "Site", "ReportDay", "SalesOrderNumber", "SKUCode", change.alias("Change"), F.col("old.qty").alias("OldQty"),
        F.col("new.qty").alias("NewQty"), F.col("old.day").alias("OldShipDate"), F.col("new.day").alias("NewShipDate"))


def plan_accuracy(star: StarSchema, positions: DataFrame, today: str | _dt.date = DEFAULT_TODAY) -> DataFrame:
    """Planned good sales against ordered cases per site, by how many days ahead they were planned.

    ``positions`` holds the planning positions of every report, not only the newest of each date.
    """
    planned = (positions.select("SKUCode", "SnapshotDate", "GoodSalesShipping", *report_of("planning", "xlsm"))
               .filter((F.col("SnapshotDate") >= F.col("ReportDay")) & (F.col("SnapshotDate") <= F.lit(str(today)).cast("date")))
               .groupBy("Site", "SKUCode", "ReportDay", "SnapshotDate").agg(exact_sum("GoodSalesShipping").alias("_planned")))
    ordered = (known_lines(star.fact_demand.filter(F.col("SalesType") == "GOOD"), star)
               .groupBy(F.col("LocationCode").alias("Site"), "SKUCode", date_from_key("ShipDateKey").alias("SnapshotDate"))
               .agg(exact_sum("OriginalQty").alias("_ordered")))
    both = planned.join(ordered, ["Site", "SKUCode", "SnapshotDate"], "left").withColumn("_ordered", F.coalesce("_ordered", F.lit(0.0)))
    return (both.groupBy("Site", F.datediff("SnapshotDate", "ReportDay").alias("DaysAhead"))
            .agg(F.count(F.lit(1)).alias("Positions"), exact_sum("_planned").alias("PlannedQty"), exact_sum("_ordered").alias("OrderedQty"),
                 exact_sum(F.abs(F.col("_planned") - F.col("_ordered"))).alias("AbsError"))
            .withColumn("ErrorPct", F.when(F.col("OrderedQty") != 0, F.col("AbsError") / F.col("OrderedQty") * 100)))


def short_delivery_risk(inbound: DataFrame, today: str | _dt.date = DEFAULT_TODAY, prior: int = PRIOR_LINES) -> DataFrame:
    """How likely each purchase-order line of the coming 14 days is to arrive short.

    A vendor's share of short lines so far, drawn towards the whole network's share as if that came
    from ``prior`` more lines. Receipts of lines due after ``today`` have no influence.
    """
    end = F.lit(str(today)).cast("date")
    expected = inbound.filter(F.col("ExpectedQty") > 0)
    past = (expected.filter((F.col("DeliveryDate") <= end) & F.col("ReceivedQty").isNotNull())
            .groupBy("VendorCode").agg(F.count(F.lit(1)).alias("_lines"), F.count_if(F.col("ReceivedQty") < F.col("ExpectedQty")).alias("_short")))
    overall = past.select(F.coalesce(F.sum("_short") / F.sum("_lines"), F.lit(0.5))).scalar()
    count = lambda c: F.coalesce(c, F.lit(0))
    return (expected.filter((F.col("DeliveryDate") > end) & (F.col("DeliveryDate") <= F.date_add(end, RISK_DAYS)))
            .join(past, "VendorCode", "left")
            .select("report_file", "report_row", "PONumber", "VendorCode", "SKUCode", "LocationCode", "DeliveryDate", "ExpectedQty",
                    ((count("_short") + prior * overall) / (count("_lines") + prior)).alias("ShortChance")))
