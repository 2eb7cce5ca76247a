"""A stored star schema that takes in new report files without rebuilding its facts.

Each refresh ingests the report files it has not seen, finds the dates they touch and writes the facts
of those dates only, into a folder of its own. A small table says which refresh holds each date, so
nothing is overwritten, readers keep a whole star schema while a refresh runs, and a refresh that was
stopped is simply repeated. Codes keep their surrogate keys from one refresh to the next; new codes are
numbered on from the greatest key.

A report can also change what older lines mean, when it gives a finished item code to another raw item.
The dates of those lines are written anew as well. Dimensions are small and rewritten each time.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratewise.functions.text import date_key
from cratewise.operators import planning_report as pr
from cratewise.operators import star as st
from cratewise.operators.keys import with_dense_key
from cratewise.operators.staging import latest_inbound, latest_sales
from cratewise.plans import jobs, storage
from cratewise.plans.pipeline import build_dimensions, write_by_date

COMPLETE_MARKER = "_COMPLETE"
CODES = {"dim_product": ("SKUCode", "SKUKey"), "dim_location": ("LocationCode", "LocationKey"),
         "dim_vendor": ("VendorCode", "VendorKey"), "dim_customer": ("ShipToCode", "CustomerKey")}
# fact: its date key, the staged table whose rows it comes from and their date
FACTS = {"Fact_Inbound": ("DeliveryDateKey", "inbound", "DeliveryDate"), "Fact_Demand": ("ShipDateKey", "sales", "ShipmentDate"),
         "Fact_Inventory": ("DateKey", "positions", "SnapshotDate"), "Fact_Transfers": ("ShipDateKey", "positions", "SnapshotDate")}


def with_stored_keys(built: DataFrame, stored: DataFrame, code: str, key: str) -> DataFrame:
    """A dimension whose known codes keep their stored key and whose new codes follow the greatest one.

    ``stored`` holds ``Code`` and ``Key``. New codes are numbered in the order of the keys they came with.
    """
    known = stored.select(F.col("Code").alias(code), F.col("Key").alias("_stored"))
    new = with_dense_key(built.join(known, code, "left_anti").select(code, F.col(key).alias("_order")), "_new", ["_order"]).drop("_order")
    greatest = stored.select(F.coalesce(F.max("Key"), F.lit(0))).scalar()
    return (built.join(known, code, "left").join(new, code, "left")
            .withColumn(key, F.coalesce("_stored", F.col("_new") + greatest)).select(*built.columns))


def _put(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _touched_dates(spark: SparkSession, staged: str, runs: DataFrame, aliases: DataFrame, old_aliases: DataFrame | None) -> DataFrame:
    """``(Table, Date)`` of the facts that the given ingestion runs change."""
    changed = None
    if old_aliases is not None:
        before = old_aliases.select("FinSKUCode", F.col("_raw").alias("_before"))
        changed = (aliases.join(before, "FinSKUCode", "full").filter(~F.col("_raw").eqNullSafe(F.col("_before")))
                   .select(F.col("FinSKUCode").alias("SKUCode")))
        changed = None if changed.isEmpty() else changed
    out = None
    for table, (_, source, date) in FACTS.items():
        rows = spark.read.parquet(os.path.join(staged, "staged", source))
        dates = rows.join(runs, "run_id", "left_semi").select(F.lit(table).alias("Table"), F.col(date).alias("Date"))
        if changed is not None and source != "positions":
            dates = dates.unionByName(jobs.read_staged(spark, staged, source).join(changed, "SKUCode", "left_semi")
                                      .select(F.lit(table).alias("Table"), F.col(date).alias("Date")))
        out = dates if out is None else out.unionByName(dates)
    return out.distinct()


def _on_dates(rows: DataFrame, column: str, dates: DataFrame) -> DataFrame:
    """Rows of the given dates; the range of dates lets the scan skip the files of other times."""
    first, last = dates.agg(F.min("Date"), F.max("Date")).first()
    return rows.filter(F.col(column).between(F.lit(first), F.lit(last))).join(dates, F.col(column) == F.col("Date"), "left_semi")


def _facts(spark: SparkSession, staged: str, dims: dict[str, DataFrame], aliases: DataFrame, touched: DataFrame) -> dict[str, DataFrame]:
    dates = {t: touched.filter(F.col("Table") == t).select("Date") for t in FACTS}
    read = lambda name, column, table: _on_dates(jobs.read_staged(spark, staged, name), column, dates[table])
    products, locations = dims["dim_product"], dims["dim_location"]
    positions = pr.newest_report_rows(read("positions", "SnapshotDate", "Fact_Inventory"))
    return {
        "Fact_Inbound": st.fact_inbound(latest_inbound(read("inbound", "DeliveryDate", "Fact_Inbound")), products, locations,
                                        dims["dim_vendor"], aliases),
        "Fact_Demand": st.fact_demand(latest_sales(read("sales", "ShipmentDate", "Fact_Demand")), products, locations,
                                      dims["dim_customer"], aliases),
        "Fact_Inventory": st.fact_inventory(positions, products, locations),
        "Fact_Transfers": st.fact_transfers(read("transfers", "ShipDate", "Fact_Transfers"), positions, products, locations),
    }


def incremental_star_refresh(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Take new report files into the star schema and planning tables under ``out``; returns the alerts.

    Without new files nothing is written.
    """
    staged, versions = os.path.join(out, "ingest"), os.path.join(out, "published")
    jobs.ingest_site_reports(spark, root, staged)
    current = storage.current_version(spark, versions, COMPLETE_MARKER)
    stored = None if current is None else lambda name: spark.read.parquet(os.path.join(storage.version_path(versions, current), name))
    runs = jobs.recorded_runs(spark, staged)
    new_runs = runs if stored is None else runs.join(stored("Runs"), "run_id", "left_anti")
    if new_runs.isEmpty() and stored is not None:
        return current_alerts(spark, out)

    number = storage.next_version(spark, versions)
    folder = storage.version_path(versions, number)
    reports = jobs.reports_from_staged(spark, staged)
    # every dimension reads the newest lines; written once, they are not searched for again each time
    lines = {name: replace(table, clean=_put(table.clean, os.path.join(folder, "Lines", name)))
             for name, table in (("inbound", reports.inbound), ("sales", reports.sales))}
    reports = replace(reports, **lines)
    dims = build_dimensions(reports)
    # "the last item of a finished code" goes by the order of first appearance, which stored keys don't follow
    aliases = _put(st.raw_sku_aliases(reports.sku_map, dims["dim_product"]), os.path.join(folder, "Item_Aliases"))
    keys = None
    for name, dim in dims.items():
        if stored is not None and name in CODES:
            dim = with_stored_keys(dim, stored("Keys").filter(F.col("Dimension") == name), *CODES[name])
        dims[name] = dim = _put(dim, os.path.join(folder, st.StarSchema.TABLE_NAMES[name]))
        if name in CODES:
            code, key = CODES[name]
            rows = dim.select(F.lit(name).alias("Dimension"), F.col(code).alias("Code"), F.col(key).cast("bigint").alias("Key"))
            keys = rows if keys is None else keys.unionByName(rows)
    _put(keys if stored is None else keys.unionByName(stored("Keys")).distinct(), os.path.join(folder, "Keys"))

    touched = _put(_touched_dates(spark, staged, new_runs, aliases, stored("Item_Aliases") if stored else None),
                   os.path.join(folder, "Touched"))
    places = touched.withColumn("Refresh", F.lit(number))
    if stored is not None:
        places = places.unionByName(stored("Fact_Dates").join(touched, ["Table", "Date"], "left_anti"))
    _put(places, os.path.join(folder, "Fact_Dates"))
    for table, fact in _facts(spark, staged, dims, aliases, touched).items():
        _put(fact.limit(0), os.path.join(folder, table))  # names and types, for dates without rows
        write_by_date(fact, FACTS[table][0], os.path.join(out, "facts", table, f"Refresh={number}"))
    jobs.planning_run(spark, read_version(spark, out, number), folder)
    _put(runs, os.path.join(folder, "Runs"))
    spark.createDataFrame([(1,)], "done int").write.mode("overwrite").parquet(os.path.join(folder, COMPLETE_MARKER))
    return current_alerts(spark, out)


def read_version(spark: SparkSession, out: str, number: int) -> st.StarSchema:
    """The star schema as one refresh left it."""
    folder = storage.version_path(os.path.join(out, "published"), number)
    tables = {}
    for attr, table in st.StarSchema.TABLE_NAMES.items():
        df = spark.read.parquet(os.path.join(folder, table))
        if table in FACTS:
            key = FACTS[table][0]
            places = (spark.read.parquet(os.path.join(folder, "Fact_Dates")).filter(F.col("Table") == table)
                      .select("Refresh", date_key("Date").alias(key)))
            written = spark.read.schema(df.withColumn("Refresh", F.lit(0)).schema).parquet(os.path.join(out, "facts", table))
            df = written.join(places, ["Refresh", key], "left_semi").select(*df.columns)
        tables[attr] = df
    return st.StarSchema(**tables)


def current_star(spark: SparkSession, out: str) -> st.StarSchema:
    """The star schema of the latest complete refresh."""
    return read_version(spark, out, storage.current_version(spark, os.path.join(out, "published"), COMPLETE_MARKER))


def current_alerts(spark: SparkSession, out: str) -> DataFrame:
    """Network alerts of the latest complete refresh."""
    versions = os.path.join(out, "published")
    number = storage.current_version(spark, versions, COMPLETE_MARKER)
    return spark.read.parquet(os.path.join(storage.version_path(versions, number), "Intermediate_Network_Alerts"))
