"""Receipt and open-demand state kept current as report rows stream in.

Rows are typed with the same staging rules as the batch jobs. A line's figures live per
report file in the state, so when a newer report of a line arrives its older report
simply stops being the newest one and drops out of the result (a retraction, not an
addition). Unparseable rows go to a quarantine folder per batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratewise.operators.staging import INBOUND_LINE_KEY, SALES_LINE_KEY, stage_inbound_rows, stage_sales_rows
from cratewise.sources.tables import RAW_TABLES
from cratewise.streaming.runner import fold_stream


def raw_schema(name: str) -> str:
    """Stream schema of a raw report table (``report_row`` int, every other column text)."""
    return ", ".join(f"{c} {'int' if c == 'report_row' else 'string'}" for c in RAW_TABLES[name])


def _newest_rows(state: DataFrame, key: list[str]) -> DataFrame:
    """State rows of each line's greatest report file; key parts may be null (null-safe)."""
    newest = state.groupBy(*key).agg(F.max("report_file").alias("_newest"))
    n = newest.select(*[F.col(k).alias("_n_" + k) for k in key], "_newest")
    cond = None
    for k in key:
        c = state[k].eqNullSafe(n["_n_" + k])
        cond = c if cond is None else cond & c
    return (state.join(n, cond & (state["report_file"] == n["_newest"]))
            .drop(*["_n_" + k for k in key], "_newest"))


def _keep_quarantine(quarantine: DataFrame, folder: str, epoch: int) -> None:
    quarantine.write.mode("overwrite").parquet(os.path.join(folder, f"epoch={epoch}"))


def inbound_receipt_stream(stream: DataFrame, state_folder: str, quarantine_folder: str,
                           checkpoint: str) -> DataFrame | None:
    """Per PO line and report file: expected and received sums; returns the state table."""

    def stage(batch: DataFrame, epoch: int) -> DataFrame:
        staged = stage_inbound_rows(batch)
        _keep_quarantine(staged.quarantine, quarantine_folder, epoch)
        return staged.clean.select(*INBOUND_LINE_KEY, "report_file", "ExpectedQty", "ReceivedQty")

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*INBOUND_LINE_KEY, "report_file").agg(
            F.sum("ExpectedQty").alias("ExpectedQty"), F.sum("ReceivedQty").alias("ReceivedQty"))

    return fold_stream(stream.dropDuplicates(["report_file", "report_row"]), state_folder, checkpoint,
                       stage, merge, INBOUND_LINE_KEY)


def receipt_state(state: DataFrame) -> DataFrame:
    """Current receipt per PO line: the newest report's sums and the shortage."""
    return (_newest_rows(state, INBOUND_LINE_KEY)
            .select(*INBOUND_LINE_KEY, "ExpectedQty", "ReceivedQty",
                    (F.col("ExpectedQty") - F.coalesce(F.col("ReceivedQty"), F.lit(0.0))).alias("Shortage")))


def open_demand_stream(stream: DataFrame, state_folder: str, quarantine_folder: str,
                       checkpoint: str) -> DataFrame | None:
    """Per order line, report file and commodity: open good demand; returns the state table."""

    def stage(batch: DataFrame, epoch: int) -> DataFrame:
        staged = stage_sales_rows(batch)
        _keep_quarantine(staged.quarantine, quarantine_folder, epoch)
        good = (F.col("SalesType") == "GOOD") & (F.col("OutstandingQty") > 0)
        return staged.clean.select(*SALES_LINE_KEY, "report_file", "Commodity",
                                    F.when(good, F.col("OutstandingQty")).alias("Demand"),
                                    F.when(good, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("Lines"))

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*SALES_LINE_KEY, "report_file", "Commodity").agg(
            F.sum("Demand").alias("Demand"), F.sum("Lines").cast("bigint").alias("Lines"))

    return fold_stream(stream.dropDuplicates(["report_file", "report_row"]), state_folder, checkpoint,
                       stage, merge, SALES_LINE_KEY)


def demand_state(state: DataFrame) -> DataFrame:
    """Open good demand per site, commodity and ship date from each line's newest report."""
    current = _newest_rows(state, SALES_LINE_KEY)
    return (current.filter(F.col("Commodity").isNotNull() & (F.col("Lines") > 0))
            .groupBy("LocationCode", "Commodity", "ShipmentDate")
            .agg(F.sum("Demand").alias("Demand"), F.sum("Lines").cast("bigint").alias("Lines")))
