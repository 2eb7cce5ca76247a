"""Named tables under a root folder.

Raw report tables (one Parquet dataset per name) are read with their declared columns only,
so Spark prunes the rest at the scan. Curated tables are written in Parquet and bound by
column name on the way back, never by position.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Raw inputs of the planning workload and the columns each job needs from them.
RAW_TABLES: dict[str, tuple[str, ...]] = {
    "sales_lines": (
        "report_file", "report_row", "shipping_location", "vendor_name", "shipment_date",
        "ready_date", "customer_sales_type", "source_id", "destination_name",
        "dest_ship_to_code", "item_no", "description", "description_2", "original_quantity",
        "finished_quantity", "outstanding_quantity", "unit_price", "not_fully_allocated",
    ),
    "inbound_lines": (
        "report_file", "report_row", "delivery_date", "location", "po_number", "vendor_code",
        "vendor", "item_no", "description", "commodity", "color", "expected_qty", "status",
        "received_quantity", "time_received",
    ),
    "planning_cells": ("report_file", "sheet", "row", "col", "value"),
    "production_orders": (
        "prod_order_no", "item_no", "location_code", "ending_date", "planned_qty",
        "remaining_qty", "finished_qty", "production_reason",
    ),
    "allocation_overrides": (
        "override_id", "alert_id", "ship_to_code", "sku_code", "ship_date", "final_qty",
        "edited_at", "edited_by",
    ),
    "scenario_orders": (
        "scenario_id", "policy_id", "sku_label", "total_supply", "customer_name",
        "priority_tier", "original_order_qty",
    ),
    "cut_policies": ("policy_id", "priority_tier", "cut_rate", "unit_price"),
}


def table_path(root: str, name: str, suffix: str = ".parquet") -> str:
    """Path of a named table under ``root``; a folder without suffix is accepted too."""
    with_suffix = os.path.join(root, name + suffix)
    if "://" in root or os.path.exists(with_suffix):
        return with_suffix
    plain = os.path.join(root, name)
    return plain if os.path.exists(plain) else with_suffix


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw report table, keeping only the columns the jobs use."""
    df = spark.read.parquet(table_path(root, name))
    cols = RAW_TABLES.get(name)
    return df.select(*cols) if cols else df


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
               columns: list[str] | None = None) -> DataFrame:
    """Read a curated table by name; a missing table is an error.

    CSV is read with a header and no schema inference; ``columns`` selects by name, which
    protects against files whose column order differs.
    """
    if fmt == "csv":
        df = spark.read.option("header", True).csv(os.path.join(root, name + ".csv"))
    else:
        df = spark.read.format(fmt).load(table_path(root, name, "." + fmt if fmt != "parquet" else ".parquet"))
    return df.select(*columns) if columns else df


def write_table(df: DataFrame, root: str, name: str, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> str:
    """Overwrite a named table under ``root``; returns its path."""
    path = os.path.join(root, name + ("" if fmt == "parquet" else "." + fmt))
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path
