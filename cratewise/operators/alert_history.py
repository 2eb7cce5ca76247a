"""Shortage alerts as they stood on every report day, and how each one developed.

An alert of a past day follows from the reports known on that day only: order lines, item names and
stock positions that later reports replaced count as they were. Building the star schema once per day
would cost as many builds as there are days. Instead every line, item and position is given the days
on which it was the current version (``From`` up to, not including, ``To``), and open demand is added
up from what changes on each day. The work follows the number of report rows, not rows times days.

Days are numbered from 0 in order. Reports without a date in their name count from the first day on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cratewise.functions.rounding import round_half_even as rn
from cratewise.functions.rules import alert_severity
from cratewise.operators.staging import INBOUND_LINE_KEY, SALES_LINE_KEY
from cratewise.operators.star import location_type, product_attributes

_REPORT_DATE = r"/(\d{4}-\d{2}-\d{2})\.[^/.]*$"
NEVER = 2 ** 31 - 1
AMOUNT = "decimal(38,6)"
HISTORY_COLUMNS = ["ReportDay", "LocationCode", "Commodity", "AvailableSupply", "TotalDemand", "Shortage", "Severity",
                   "Change", "OpenSince"]


def report_date(file: Column | str) -> Column:
    """The date in a report's file name, else null."""
    return F.try_to_date(F.nullif(F.regexp_extract(file, _REPORT_DATE, 1), F.lit("")), "yyyy-MM-dd")


def day_numbers(planning_files: DataFrame, *others: DataFrame) -> DataFrame:
    """``(Date, Day, IsReportDay)``: the first report day on or after each date in a report name.

    Dates after the last report day are left out. One row per calendar date, so the windows stay small
    however many reports there are.
    """
    days = planning_files.select(report_date("report_file").alias("Date"), F.lit(1).alias("_report"))
    for files in others:
        days = days.unionByName(files.select(report_date("report_file").alias("Date"), F.lit(0).alias("_report")))
    days = days.filter(F.col("Date").isNotNull()).groupBy("Date").agg(F.max("_report").alias("_report"))
    before = Window.orderBy("Date").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy("Date").rowsBetween(0, Window.unboundedFollowing)
    return (days.withColumn("Day", F.coalesce(F.sum("_report").over(before), F.lit(0)).cast("int"))
            .withColumn("_left", F.sum("_report").over(after)).filter(F.col("_left") > 0)
            .select("Date", "Day", (F.col("_report") == 1).alias("IsReportDay")))


def with_day(rows: DataFrame, days: DataFrame) -> DataFrame:
    """Add the number of the first day that knows each row's report; rows known too late drop out."""
    numbered = rows.withColumn("_date", report_date("report_file")).join(
        days.select(F.col("Date").alias("_date"), "Day"), "_date", "left")
    return (numbered.withColumn("Day", F.when(F.col("_date").isNull(), F.lit(0)).otherwise(F.col("Day")))
            .filter(F.col("Day").isNotNull()).drop("_date"))


def current_values(rows: DataFrame, key: list[str], value: Column, pick: Callable[[Column | str], Column]) -> DataFrame:
    """The greatest or smallest ``Value`` known so far per key, with the days ``From``, ``To`` it holds."""
    daily = rows.groupBy(*key, "Day").agg(pick(value).alias("Value"))
    so_far = Window.partitionBy(*key).orderBy("Day")
    changes = daily.withColumn("_best", pick("Value").over(so_far)).filter(F.col("Value") == F.col("_best"))
    return changes.select(*key, "Value", F.col("Day").alias("From"),
                          F.coalesce(F.lead("Day").over(so_far), F.lit(NEVER)).alias("To"))


def current_rows(rows: DataFrame, key: list[str]) -> DataFrame:
    """Rows of the newest report (greatest name) of each line, with the days on which it was the newest."""
    newest = current_values(rows, key, F.col("report_file"), F.max)
    newest = newest.select(*(F.col(k).alias(f"_k_{k}") for k in key), F.col("Value").alias("_file"), "From", "To")
    match = rows["report_file"] == newest["_file"]
    for k in key:
        match = match & rows[k].eqNullSafe(newest[f"_k_{k}"])
    return rows.join(newest, match).drop("_file", *(f"_k_{k}" for k in key))


def planned_items(labels: DataFrame) -> DataFrame:
    """``(SKUCode, FinSKUCode, Commodity, Place, From, To)`` of the items in planning reports.

    An item is named by its first block; ``Place`` orders items by that block.
    """
    block = F.struct("report_file", "StartRow", "FinSKUCode", "ProductDescription")
    first = current_values(labels, ["RawSKUCode"], block, F.min)
    commodity = product_attributes(F.col("Value.ProductDescription"), F.col("RawSKUCode"))[0]
    return first.select(F.col("RawSKUCode").alias("SKUCode"), F.col("Value.FinSKUCode").alias("FinSKUCode"), commodity,
                        F.struct("Value.report_file", "Value.StartRow", "RawSKUCode").alias("Place"), "From", "To")


def _by_finished_code(planned: DataFrame) -> DataFrame:
    """Per finished code and day of change: the commodity of its last item, if it has one that day."""
    changes = (planned.select("FinSKUCode", F.explode(F.array("From", "To")).alias("Day"))
               .filter(F.col("Day") < NEVER).distinct())
    held = planned.select(F.col("FinSKUCode").alias("_fin"), "Commodity", "Place", "From", "To")
    at = changes.join(held, (F.col("FinSKUCode") == F.col("_fin")) & (F.col("From") <= F.col("Day")) & (F.col("Day") < F.col("To")), "left")
    last = F.max_by(F.struct((F.col("_fin").isNotNull()).alias("Known"), "Commodity"), F.struct(F.col("_fin").isNotNull(), "Place"))
    return at.groupBy(F.col("FinSKUCode").alias("SKUCode"), "Day").agg(last.alias("Item"))


def _by_first_delivery(inbound: DataFrame) -> DataFrame:
    """Per item and day of change: the commodity on its first current inbound line."""
    line = F.struct("report_file", "report_row", "Commodity")
    first = current_rows(inbound, INBOUND_LINE_KEY).groupBy("SKUCode", "From", "To").agg(F.min(line).alias("Line"))
    lasting = first.filter(F.col("To") == NEVER).select("SKUCode", F.col("From").alias("Day"), F.col("Line").alias("_lasting"))
    # a line that a later report replaces counts on each of its days, and its end is a change as well
    passing = (first.filter(F.col("To") < NEVER)
               .select("SKUCode", "Line", "To", F.explode(F.sequence("From", "To")).alias("Day"))
               .select("SKUCode", "Day", F.when(F.col("Day") < F.col("To"), F.col("Line")).alias("_passing")))
    daily = (lasting.unionByName(passing, allowMissingColumns=True).groupBy("SKUCode", "Day")
             .agg(F.min("_lasting").alias("_lasting"), F.min("_passing").alias("_passing")))
    so_far = Window.partitionBy("SKUCode").orderBy("Day")
    first = F.array_min(F.array_compact(F.array(F.min("_lasting").over(so_far), "_passing")))
    return (daily.withColumn("_first", first)
            .select("SKUCode", "Day", F.struct(F.col("_first").isNotNull().alias("Known"), F.col("_first.Commodity").alias("Commodity"))
                    .alias("Item")))


def ordered_items(planned: DataFrame, inbound: DataFrame) -> DataFrame:
    """``(SKUCode, Commodity, From, To)`` for the codes on orders.

    A finished code stands for its last planned item; other codes are looked up among planned items,
    then on inbound lines.
    """
    sources = {
        "_finished": _by_finished_code(planned),
        "_planned": planned.select("SKUCode", F.col("From").alias("Day"), F.struct(F.lit(True).alias("Known"), "Commodity").alias("Item")),
        "_inbound": _by_first_delivery(inbound),
    }
    changes = None
    for name, events in sources.items():
        events = events.withColumnRenamed("Item", name)
        changes = events if changes is None else changes.unionByName(events, allowMissingColumns=True)
    changes = changes.groupBy("SKUCode", "Day").agg(*(F.max(name).alias(name) for name in sources))
    so_far = Window.partitionBy("SKUCode").orderBy("Day")
    commodity = F.lit(None).cast("string")
    for name in reversed(sources):
        latest = F.last(name, ignorenulls=True).over(so_far)
        changes = changes.withColumn(name, latest)
        commodity = F.when(F.col(name + ".Known"), F.col(name + ".Commodity")).otherwise(commodity)
    return (changes.withColumn("Commodity", commodity)
            .select("SKUCode", "Commodity", F.col("Day").alias("From"), F.coalesce(F.lead("Day").over(so_far), F.lit(NEVER)).alias("To")))


def _within(rows: DataFrame, items: DataFrame) -> DataFrame:
    """Rows with the commodity of their item; a row is split where the item's commodity changes."""
    items = items.filter(F.col("Commodity").isNotNull()).select(
        F.col("SKUCode").alias("_sku"), "Commodity", F.col("From").alias("_from"), F.col("To").alias("_to"))
    return (rows.join(items, (F.col("SKUCode") == F.col("_sku")) & (F.col("From") < F.col("_to")) & (F.col("_from") < F.col("To")))
            .withColumn("From", F.greatest("From", "_from")).withColumn("To", F.least("To", "_to")).drop("_sku", "_from", "_to"))


def demand_changes(sales: DataFrame, items: DataFrame) -> DataFrame:
    """``(LocationCode, Commodity, Day, Demand)``: by how much open good demand rises or falls that day."""
    open_lines = (current_rows(sales, SALES_LINE_KEY)
                  .filter((F.col("SalesType") == "GOOD") & (F.col("OutstandingQty") > 0) & F.col("ShipToCode").isNotNull())
                  .groupBy("LocationCode", "SKUCode", "From", "To").agg(F.sum(F.col("OutstandingQty").cast(AMOUNT)).alias("_qty")))
    change = F.explode(F.array(F.struct(F.col("From").alias("Day"), F.col("_qty").alias("Demand")),
                               F.struct(F.col("To").alias("Day"), (-F.col("_qty")).cast(AMOUNT).alias("Demand"))))
    return (_within(open_lines, items).select("LocationCode", "Commodity", change.alias("_c")).select("LocationCode", "Commodity", "_c.*")
            .filter(F.col("Day") < NEVER).groupBy("LocationCode", "Commodity", "Day").agg(F.sum("Demand").cast(AMOUNT).alias("Demand")))


def daily_supply(positions: DataFrame, planned: DataFrame, days: DataFrame) -> DataFrame:
    """``(LocationCode, Commodity, Day, Supply)`` on each day's snapshot, the latest date then known."""
    known = days.filter("IsReportDay").select("Day").join(positions.groupBy("Day").agg(F.max("SnapshotDate").alias("_latest")), "Day", "left")
    snapshots = known.select(F.max("_latest").over(Window.orderBy("Day")).alias("SnapshotDate"), F.col("Day").alias("_day"))
    totals = (positions.filter(location_type(F.col("LocationCode")) == "MPL").join(snapshots.select("SnapshotDate").distinct(), "SnapshotDate")
              .groupBy("LocationCode", "SKUCode", "SnapshotDate", "report_file", "Day").agg(F.sum(F.col("TotalSupply").cast(AMOUNT)).alias("_qty")))
    current = current_rows(totals, ["LocationCode", "SKUCode", "SnapshotDate"]).drop("Day")
    return (_within(current, planned.select("SKUCode", "Commodity", "From", "To")).join(snapshots, "SnapshotDate")
            .filter((F.col("From") <= F.col("_day")) & (F.col("_day") < F.col("To")))
            .groupBy("LocationCode", "Commodity", F.col("_day").alias("Day")).agg(F.sum("_qty").cast(AMOUNT).alias("Supply")))


def daily_alerts(inbound: DataFrame, sales: DataFrame, labels: DataFrame, positions: DataFrame, days: DataFrame) -> DataFrame:
    """``(Day, LocationCode, Commodity, AvailableSupply, TotalDemand, Shortage, Severity)``."""
    planned = planned_items(labels)
    at_sites = sales.filter(location_type(F.col("LocationCode")) == "MPL")
    demand = demand_changes(at_sites, ordered_items(planned, inbound))
    both = (daily_supply(positions, planned, days).unionByName(demand, allowMissingColumns=True)
            .groupBy("LocationCode", "Commodity", "Day").agg(F.max("Supply").alias("Supply"), F.max("Demand").alias("Demand")))
    so_far = Window.partitionBy("LocationCode", "Commodity").orderBy("Day")
    supply, open_demand = F.col("Supply").cast("double"), F.col("_demand").cast("double")
    shortage = rn(F.greatest(open_demand - supply, F.lit(0.0)))
    return (both.withColumn("_demand", F.sum("Demand").over(so_far)).withColumn("_short", shortage)
            .filter(F.col("Supply").isNotNull() & (F.col("_short") > 0))
            .select("Day", "LocationCode", "Commodity", rn(supply).cast("bigint").alias("AvailableSupply"),
                    rn(open_demand).cast("bigint").alias("TotalDemand"), F.col("_short").cast("bigint").alias("Shortage"),
                    alert_severity(F.col("_short"), open_demand).alias("Severity")))


def alert_history(inbound: DataFrame, sales: DataFrame, labels: DataFrame, positions: DataFrame, days: DataFrame) -> DataFrame:
    """Alerts of every report day with how they changed since the day before, and their closing.

    The first four tables hold the staged rows of all reports with their ``Day`` (see ``with_day``).
    ``Change`` is New, Worse, Better, Same or, on the first day without the alert, Closed with null
    figures. ``OpenSince`` is the first day of the alert's unbroken run.
    """
    alerts = daily_alerts(inbound, sales, labels, positions, days)
    by_alert = Window.partitionBy("LocationCode", "Commodity").orderBy("Day")
    run = F.col("Day") - F.row_number().over(by_alert)  # the same for all days of an unbroken run
    alerts = alerts.withColumn("_run", run)
    in_run = Window.partitionBy("LocationCode", "Commodity", "_run")
    before = F.lag("Shortage").over(in_run.orderBy("Day"))
    change = (F.when(before.isNull(), F.lit("New")).when(F.col("Shortage") > before, F.lit("Worse"))
              .when(F.col("Shortage") < before, F.lit("Better")).otherwise(F.lit("Same")))
    alerts = alerts.withColumn("Change", change).withColumn("_since", F.min("Day").over(in_run)).drop("_run")
    closed = (alerts.groupBy("LocationCode", "Commodity", "_since").agg((F.max("Day") + 1).alias("Day"))
              .withColumn("Change", F.lit("Closed")))
    dates = days.filter("IsReportDay").select("Day", F.col("Date").alias("ReportDay"))
    since = dates.select(F.col("Day").alias("_since"), F.col("ReportDay").alias("OpenSince"))
    return (alerts.unionByName(closed, allowMissingColumns=True).join(dates, "Day").join(since, "_since").select(*HISTORY_COLUMNS))
