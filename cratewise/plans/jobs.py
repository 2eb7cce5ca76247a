"""Whole jobs: ingestion of report files, star-schema build, planning run, alert history.

Each job writes its results as tables and can be rerun after a stop:

* ``ingest_site_reports`` stages the report files it has not seen before. Rows land in a
  run folder first; the run is recorded in the manifest only after every table of the run
  is committed, and readers use recorded runs only. A stopped run is simply repeated.
* ``build_star_schema`` and ``planning_run`` overwrite named tables.
* ``alert_history`` writes the alerts of every report day known so far.

``refresh`` keeps a stored star schema current with the same ingestion.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratewise.operators import alert_history as ah
from cratewise.operators import planning as pl
from cratewise.operators import planning_report as pr
from cratewise.operators import star as st
from cratewise.operators.staging import Staged, latest_inbound, latest_sales, stage_inbound_rows, stage_sales_rows
from cratewise.plans import storage
from cratewise.plans.pipeline import Reports, publish_staged, reports_from, write_star
from cratewise.sources.tables import read_raw

REPORT_SOURCES = ("inbound_lines", "sales_lines", "planning_cells")
MANIFEST_SCHEMA = "source string, report_file string, run_id string"


def _manifest(spark: SparkSession, out: str) -> DataFrame:
    path = os.path.join(out, "_manifest")
    if storage.exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], MANIFEST_SCHEMA)


def recorded_runs(spark: SparkSession, out: str) -> DataFrame:
    """The ingestion runs whose tables are complete."""
    return _manifest(spark, out).select("run_id").distinct()


def ingest_site_reports(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Stage report files not ingested before; returns the files this run recorded.

    Inbound and sales rows are typed and split from their quarantine; planning cells are
    parsed into headers, item blocks, positions and transfers (files with non-numeric
    measure cells or without dates are recorded as rejected). Nothing is collected: the
    set of new files is itself a table written for the run.
    """
    run_id = "r" + time.strftime("%Y%m%d%H%M%S") + f"{int(time.time() * 1000) % 1000:03d}"
    manifest = _manifest(spark, out)
    pending_path = os.path.join(out, "_pending", f"run_id={run_id}")
    new_files = None
    for source in REPORT_SOURCES:
        seen = manifest.filter(F.col("source") == source).select("report_file")
        files = (read_raw(spark, root, source).select("report_file").distinct()
                 .join(seen, "report_file", "left_anti").withColumn("source", F.lit(source)))
        new_files = files if new_files is None else new_files.unionByName(files)
    new_files.write.mode("overwrite").parquet(pending_path)
    pending = spark.read.parquet(pending_path)

    def fresh(source: str) -> DataFrame:
        names = pending.filter(F.col("source") == source).select("report_file")
        return read_raw(spark, root, source).join(names, "report_file", "left_semi")

    def put(df: DataFrame, name: str) -> None:
        df.write.mode("overwrite").parquet(os.path.join(out, "staged", name, f"run_id={run_id}"))

    inbound = stage_inbound_rows(fresh("inbound_lines"))
    put(inbound.clean, "inbound")
    put(inbound.quarantine, "inbound_quarantine")
    sales = stage_sales_rows(fresh("sales_lines"))
    put(sales.clean, "sales")
    put(sales.quarantine, "sales_quarantine")
    cells = fresh("planning_cells")
    header = pr.planning_report_header(cells)
    blocks = pr.planning_blocks(cells)
    positions = pr.planning_positions(cells, blocks, header.rows)
    put(header.rows, "header")
    put(pr.block_labels(cells, blocks), "block_labels")
    put(positions.rows, "positions")
    put(positions.rejected, "rejected_files")
    put(pr.planning_transfers(cells, blocks, header.rows), "transfers")
    # Recording the run last makes everything above visible to readers at once.
    pending.select("source", "report_file", F.lit(run_id).alias("run_id")).write.mode("append").parquet(
        os.path.join(out, "_manifest"))
    return (spark.read.parquet(os.path.join(out, "_manifest")).filter(F.col("run_id") == run_id)
            .groupBy("run_id", "source").agg(F.count(F.lit(1)).alias("files")))


def read_staged(spark: SparkSession, out: str, name: str) -> DataFrame:
    """Rows of a staged table from recorded runs only."""
    rows = spark.read.parquet(os.path.join(out, "staged", name))
    return rows.join(recorded_runs(spark, out), "run_id", "left_semi").drop("run_id")


def reports_from_staged(spark: SparkSession, out: str) -> Reports:
    """Staged reports of every recorded ingestion run, versioned across runs."""
    inbound = Staged(latest_inbound(read_staged(spark, out, "inbound")),
                     read_staged(spark, out, "inbound_quarantine"))
    sales = Staged(latest_sales(read_staged(spark, out, "sales")), read_staged(spark, out, "sales_quarantine"))
    header = pr.Parsed(read_staged(spark, out, "header"), read_staged(spark, out, "rejected_files"))
    labels = read_staged(spark, out, "block_labels")
    positions = read_staged(spark, out, "positions")
    return Reports(
        inbound=inbound, sales=sales, header=header,
        blocks=labels.select("report_file", "StartRow", F.col("RawSKUCode").alias("RawCode")),
        sku_map=pr.first_block_per_item(labels),
        positions=pr.Parsed(positions, header.rejected),
        transfers=read_staged(spark, out, "transfers"),
        merged_positions=pr.newest_report_rows(positions))


def _read_star(spark: SparkSession, folder: str) -> st.StarSchema:
    return st.StarSchema(**{a: spark.read.parquet(os.path.join(folder, n))
                            for a, n in st.StarSchema.TABLE_NAMES.items()})


def build_star_schema(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Staged reports → five dimensions and four facts written under ``out``.

    The staged reports are written first, so they are parsed once and not for each of the nine
    tables. Returns the orphan-key report, which is also written (``Orphan_Key_Report``); orphan
    keys are a warning, never a failure.
    """
    write_star(publish_staged(reports_from(spark, root), os.path.join(out, "staged")), out)
    written = _read_star(spark, out)
    st.orphan_key_report(written).write.mode("overwrite").parquet(os.path.join(out, "Orphan_Key_Report"))
    return spark.read.parquet(os.path.join(out, "Orphan_Key_Report"))


def _row_counts(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    parts = [spark.read.parquet(os.path.join(folder, n)).agg(F.count(F.lit(1)).alias("Rows"))
             .select(F.lit(n).alias("Table"), "Rows") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def planning_run(spark: SparkSession, star: st.StarSchema, out: str) -> DataFrame:
    """Compute and write the eight planning tables; returns their row counts."""
    tables = pl.planning_tables(star)
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(out, name))
    return _row_counts(spark, out, list(tables))


def alert_history(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Ingest new report files and write the alerts of every report day under ``out``; returns them."""
    staged = os.path.join(out, "ingest")
    ingest_site_reports(spark, root, staged)
    files = _manifest(spark, staged)
    days = ah.day_numbers(*(files.filter(F.col("source") == s) for s in ("planning_cells", "inbound_lines", "sales_lines")))
    tables = [ah.with_day(read_staged(spark, staged, name), days) for name in ("inbound", "sales", "block_labels", "positions")]
    path = os.path.join(out, "Alert_History")
    ah.alert_history(*tables, days).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
