"""Staging of the inbound and sales report tables.

Each report row is typed and trimmed. Rows lacking an item code or a parseable date go to a
quarantine with a reason instead of disappearing silently. A file loaded twice repeats its
rows exactly, so ``(report_file, report_row)`` copies collapse to one. When a line appears in
the reports of several days, only the rows from the newest report file (greatest name) are
kept, so a receipt or an outstanding quantity is never counted twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cratewise.functions.text import clean_text, parse_date, parse_number, parse_timestamp_ntz, strip_ws

QUARANTINE_COLUMNS = ["report_file", "report_row", "reason"]


@dataclass(frozen=True)
class Staged:
    """A staged table and the rows it rejected (``report_file, report_row, reason``)."""

    clean: DataFrame
    quarantine: DataFrame


def _latest_version(df: DataFrame, line_key: list[str]) -> DataFrame:
    """Keep the rows of each line that come from its greatest ``report_file``, copies once.

    Rows are shuffled by line and sorted once, newest report first: a row stays when its file is
    the first one of its line and the row before it is not a copy. Key parts may be missing; a
    line is at most what one item, site and day have without an order number. The hash of the
    line comes first in the sort because numbers compare faster than codes.
    """
    df = df.repartition(*line_key).withColumn("_line", F.xxhash64(*line_key))
    line = Window.partitionBy("_line", *line_key).orderBy(F.desc("report_file"), "report_row")
    so_far = line.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.lag(F.struct("report_file", "report_row")).over(line)
    marked = (df.withColumn("_newest", F.first("report_file").over(so_far))
              .withColumn("_copy", before.eqNullSafe(F.struct("report_file", "report_row"))))
    return marked.filter((F.col("report_file") == F.col("_newest")) & ~F.col("_copy")).drop("_line", "_newest", "_copy")


def _split(typed: DataFrame, item: str, date: str, date_raw: str) -> tuple[DataFrame, DataFrame]:
    reason = (F.when(F.col(item).isNull(), F.lit("missing item"))
              .when(F.col(date_raw).isNull(), F.lit("missing date"))
              .when(F.col(date).isNull(), F.lit("unparseable date")))
    flagged = typed.withColumn("_reason", reason)
    good = flagged.filter(F.col("_reason").isNull()).drop("_reason")
    bad = flagged.filter(F.col("_reason").isNotNull()).select(
        "report_file", "report_row", F.col("_reason").alias("reason"))
    return good, bad


def _newest_cells(raw: DataFrame, columns: list[str], line: list[str], date: str) -> DataFrame:
    """Stripped cells (blank → null) of the newest report of each line, copies collapsed.

    A line is known by its ``line`` cells and its ``date``. Only those are read before the
    shuffle; the other cells are stripped and parsed afterwards, for the rows that stay.
    """
    def stripped(df: DataFrame, some: list[str]) -> DataFrame:
        return df.withColumns({c: strip_ws(c) for c in some}).withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in some})

    key = [*line, date]
    rows = stripped(raw.select("report_file", F.col("report_row").cast("int").alias("report_row"), *columns), key)
    newest = _latest_version(rows.withColumn("_line_date", parse_date(date, cleaned=True)), [*line, "_line_date"])
    return stripped(newest, [c for c in columns if c not in key])


def _stripped(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Copies collapsed, every text cell stripped once (blank → null).

    Rows are hash-partitioned on ``(report_file, report_row)`` first: copies meet in one
    partition, the de-duplication needs no second shuffle, and the per-cell parsing that
    follows runs in parallel however few files the scan had. Cells are stripped below the
    window, so that the parsing and filters above it do not strip them again for every use;
    the row number comes first in the sort because numbers compare faster than file names.
    """
    key = ["report_row", "report_file"]
    first = Window.partitionBy(*key).orderBy(*key)
    stripped = raw.repartition(*key).select(*key, *[strip_ws(c).alias(c) for c in columns])
    keyed = stripped.withColumn("_copy", F.row_number().over(first)).filter(F.col("_copy") == 1)
    return keyed.select(
        "report_file", F.col("report_row").cast("int").alias("report_row"),
        *[F.when(F.col(c) != "", F.col(c)).alias(c) for c in columns])


INBOUND_CELLS = ["delivery_date", "location", "po_number", "vendor_code", "vendor", "item_no", "description",
                 "commodity", "color", "expected_qty", "status", "received_quantity", "time_received"]
SALES_CELLS = ["shipping_location", "vendor_name", "shipment_date", "ready_date", "customer_sales_type", "source_id",
               "destination_name", "dest_ship_to_code", "item_no", "description", "description_2",
               "original_quantity", "finished_quantity", "outstanding_quantity", "unit_price", "not_fully_allocated"]
INBOUND_LINE_KEY = ["PONumber", "SKUCode", "LocationCode", "DeliveryDate"]
SALES_LINE_KEY = ["SalesOrderNumber", "SKUCode", "LocationCode", "ShipmentDate"]


def clean_inbound_report(raw: DataFrame) -> Staged:
    """Stage inbound PO report rows: one version of each PO line, bad rows quarantined."""
    newest = _newest_cells(raw, INBOUND_CELLS, ["po_number", "item_no", "location"], "delivery_date")
    return Staged(_typed_inbound(newest).clean, stage_inbound_rows(raw).quarantine)


def latest_inbound(rows: DataFrame) -> DataFrame:
    """Typed inbound rows reduced to the newest report of each PO line."""
    return _latest_version(rows, INBOUND_LINE_KEY)


def latest_sales(rows: DataFrame) -> DataFrame:
    """Typed sales rows reduced to the newest report of each order line."""
    return _latest_version(rows, SALES_LINE_KEY)


def stage_inbound_rows(raw: DataFrame) -> Staged:
    """Typed inbound rows and their quarantine, before any cross-file versioning.

    Works on a stream as well as on a table (the copy removal is a stateful de-duplication
    on a stream).
    """
    return _typed_inbound(_stripped(raw, INBOUND_CELLS))


def _typed_inbound(text: DataFrame) -> Staged:
    typed = text.select(
        "report_file", "report_row",
        parse_date("delivery_date", cleaned=True).alias("DeliveryDate"),
        F.col("delivery_date").alias("_date_text"),
        F.col("location").alias("LocationCode"),
        F.col("po_number").alias("PONumber"),
        F.col("vendor_code").alias("VendorCode"),
        F.col("vendor").alias("VendorName"),
        F.col("item_no").alias("SKUCode"),
        F.col("description").alias("ProductDescription"),
        F.col("commodity").alias("Commodity"),
        F.col("color").alias("Color"),
        parse_number("expected_qty", cleaned=True).alias("ExpectedQty"),
        parse_number("received_quantity", cleaned=True).alias("ReceivedQty"),
        F.col("status").alias("ReceiptStatus"),
        parse_timestamp_ntz("time_received", cleaned=True).alias("TimeReceived"),
    )
    good, bad = _split(typed, "SKUCode", "DeliveryDate", "_date_text")
    return Staged(good.drop("_date_text"), bad)


def clean_sales_report(raw: DataFrame) -> Staged:
    """Stage sales report rows with the allocated flag; latest version of each order line."""
    newest = _newest_cells(raw, SALES_CELLS, ["source_id", "item_no", "shipping_location"], "shipment_date")
    return Staged(_typed_sales(newest).clean, stage_sales_rows(raw).quarantine)


def stage_sales_rows(raw: DataFrame) -> Staged:
    """Typed sales rows and their quarantine, before any cross-file versioning."""
    return _typed_sales(_stripped(raw, SALES_CELLS))


def _typed_sales(text: DataFrame) -> Staged:
    typed = text.select(
        "report_file", "report_row",
        F.col("shipping_location").alias("LocationCode"),
        F.col("vendor_name").alias("VendorName"),
        parse_date("shipment_date", cleaned=True).alias("ShipmentDate"),
        F.col("shipment_date").alias("_date_text"),
        parse_date("ready_date", cleaned=True).alias("ReadyDate"),
        F.col("customer_sales_type").alias("SalesType"),
        F.col("source_id").alias("SalesOrderNumber"),
        F.col("destination_name").alias("CustomerName"),
        F.col("dest_ship_to_code").alias("ShipToCode"),
        F.col("item_no").alias("SKUCode"),
        F.col("description").alias("ProductDescription"),
        F.col("description_2").alias("Commodity"),
        parse_number("original_quantity", cleaned=True).alias("OriginalQty"),
        parse_number("finished_quantity", cleaned=True).alias("FinishedQty"),
        parse_number("outstanding_quantity", cleaned=True).alias("OutstandingQty"),
        parse_number("unit_price", cleaned=True).alias("UnitPrice"),
        F.coalesce(F.upper("not_fully_allocated") == F.lit("NO"), F.lit(False)).alias("AllocatedFlag"),
    )
    good, bad = _split(typed, "SKUCode", "ShipmentDate", "_date_text")
    return Staged(good.drop("_date_text"), bad)


def rejected_per_file(raw: DataFrame, item: str, date: str) -> DataFrame:
    """Lines of each report file and how many lack an item or a readable date; copies count once."""
    rejected = clean_text(item).isNull() | parse_date(date).isNull()
    return (raw.groupBy("report_file", "report_row").agg(F.max(rejected).alias("_rejected"))
            .groupBy("report_file").agg(F.count(F.lit(1)).alias("Total"), F.count_if("_rejected").alias("Rejected")))
