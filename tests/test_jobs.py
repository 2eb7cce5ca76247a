"""Whole jobs on the smallest report tables: resumable ingestion, refresh and upserts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cratewise.operators import planning as pl
from cratewise.plans import jobs, queries, refresh, storage
from cratewise.plans.pipeline import star_for


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_records_each_file_once(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "ingest")
    first = {r.source: r.files for r in jobs.ingest_site_reports(spark, small_dir, out).collect()}
    raw_files = spark.read.parquet(os.path.join(small_dir, "sales_lines.parquet")).select("report_file").distinct()
    assert first["sales_lines"] == raw_files.count()
    second = jobs.ingest_site_reports(spark, small_dir, out).collect()
    assert second == []
    staged = jobs.reports_from_staged(spark, out)
    direct = queries.clean_sales_report(spark, small_dir)
    assert rows_of(staged.sales.clean.select(*direct.columns)) == rows_of(direct)


def by_code(star):
    """The facts with business codes in place of surrogate keys, which may be numbered differently."""
    names = {"SKUKey": ("dim_product", "SKUKey", "SKUCode"), "VendorKey": ("dim_vendor", "VendorKey", "VendorCode"),
             "CustomerKey": ("dim_customer", "CustomerKey", "ShipToCode")}
    names |= {c: ("dim_location", "LocationKey", "LocationCode") for c in ("LocationKey", "OriginLocationKey", "DestLocationKey")}
    out = {}
    for table, df in star.tables().items():
        columns = sorted(df.columns)
        for column in df.columns:
            if column in names:
                dim, key, code = names[column]
                codes = getattr(star, dim).select(F.col(key).alias(column), F.col(code).alias("_code"))
                df = df.join(codes, column, "left").withColumn(column, F.col("_code")).drop("_code")
        out[table] = sorted((tuple(r) for r in df.select(columns).collect()), key=str)
    return out


def test_refresh_writes_only_touched_dates_and_equals_a_rebuild(spark, small_dir, scratch_dir):
    root, earlier = small_dir, os.path.join(scratch_dir, "earlier")
    dated = F.regexp_extract("report_file", r"(\d{4}-\d\d-\d\d)\.", 1)
    last = spark.read.parquet(f"{root}/sales_lines.parquet").select(F.max(dated)).first()[0]
    for name in jobs.REPORT_SOURCES:
        rows = spark.read.parquet(f"{root}/{name}.parquet")
        rows.filter(dated < last).write.parquet(f"{earlier}/{name}.parquet")
    out = os.path.join(scratch_dir, "refresh")
    refresh.incremental_star_refresh(spark, earlier, out)
    keys = {tuple(r) for r in spark.read.parquet(f"{out}/published/v00001/Keys").collect()}
    alerts = rows_of(refresh.incremental_star_refresh(spark, root, out))
    again = refresh.incremental_star_refresh(spark, root, out)  # no new files
    assert rows_of(again) == alerts
    assert storage.complete_versions(spark, os.path.join(out, "published"), refresh.COMPLETE_MARKER) == [1, 2]
    assert keys <= {tuple(r) for r in spark.read.parquet(f"{out}/published/v00002/Keys").collect()}

    full = star_for(spark, root)
    assert by_code(refresh.current_star(spark, out)) == by_code(full)
    direct = pl.network_alerts(full)
    assert rows_of(again.select(*direct.columns)) == rows_of(direct)
    new = spark.read.parquet(f"{root}/sales_lines.parquet").filter(dated >= last)
    written = {d for d in os.listdir(f"{out}/facts/Fact_Demand/Refresh=2") if "=" in d}
    every = {d for d in os.listdir(f"{out}/facts/Fact_Demand/Refresh=1") if "=" in d}
    assert len(written) <= new.select("shipment_date").distinct().count() and every - written


def test_build_star_schema_orphans(spark, small_dir, scratch_dir):
    report = jobs.build_star_schema(spark, small_dir, os.path.join(scratch_dir, "star")).collect()
    assert len(report) == 10 and all(r.OrphanRows >= 0 for r in report)
    assert {r.KeyColumn for r in report if r.FactTable == "Fact_Demand"} == {"SKUKey", "LocationKey", "ShipDateKey"}


def test_merge_positions_is_idempotent(spark, small_dir):
    first = rows_of(queries.merge_planning_snapshots(spark, small_dir))
    second = rows_of(queries.merge_planning_snapshots(spark, small_dir))
    assert first == second and len(first) > 0


@pytest.mark.parametrize("name", ["network_alerts", "tier_allocation", "suggested_po", "dashboard_kpis",
                                  "risk_trace", "apply_overrides", "customer_impact"])
def test_queries_run_on_small_tables(spark, small_dir, name):
    df = getattr(queries, name)(spark, small_dir)
    assert df.count() >= 0 and len(df.columns) > 0


def test_allocation_invariants(spark, small_dir):
    alloc = queries.tier_allocation(spark, small_dir)
    assert alloc.filter(F.col("SuggestedCut") + F.col("SuggestedAlloc") != F.col("OrderedQty")).count() == 0
    plan = queries.suggested_po(spark, small_dir)
    assert plan.filter(F.col("SuggestedPOQty") % 50 != 0).count() == 0
    # each column is rounded on its own, so the identity holds to within the rounding of three terms
    gap = F.abs(F.col("EndInventory") - (F.col("OpeningInventory") + F.col("Inbound") - F.col("Demand")))
    assert plan.filter(gap > 1).count() == 0
