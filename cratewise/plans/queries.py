"""Query entry points: each takes ``(spark, root)`` and returns the result DataFrame.

``root`` is a folder of report tables (``sales_lines``, ``inbound_lines``,
``planning_cells``, ``production_orders``, ``allocation_overrides``, ``scenario_orders``,
``cut_policies``, ``pack_yields``, ``pack_approvals``). Queries over the star schema share one materialised star per folder
and application (see ``pipeline.star_for``); everything else is lazy.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from cratewise.operators import exports as ex
from cratewise.operators import follow_up as fu
from cratewise.operators import fulfilment as ff
from cratewise.operators import report_changes as rc
from cratewise.operators import briefings as br
from cratewise.operators import dashboard as db
from cratewise.operators import packing as pk
from cratewise.operators import planning as pl
from cratewise.operators import planning_report as pr
from cratewise.operators import review as rv
from cratewise.operators import risk
from cratewise.operators import scenarios as sc
from cratewise.operators import star as st
from cratewise.operators import staging as sg
from cratewise.operators.keys import checkpoint_dir
from cratewise.plans import jobs, refresh, storage
from cratewise.plans.pipeline import build_star, reports_from, sku_aliases_for, star_for
from cratewise.sources.json_records import write_json_records
from cratewise.sources.tables import read_raw, table_path
from cratewise.streaming import overrides as ovs
from cratewise.streaming import reports as rps
from cratewise.streaming.runner import stream_table

# ---------------------------------------------------------------- staging and parsing


def clean_inbound_report(spark: SparkSession, root: str) -> DataFrame:
    """Staged inbound PO lines (newest version of each line)."""
    return sg.clean_inbound_report(read_raw(spark, root, "inbound_lines")).clean


def clean_sales_report(spark: SparkSession, root: str) -> DataFrame:
    """Staged sales order lines (newest version of each line) with the allocated flag."""
    return sg.clean_sales_report(read_raw(spark, root, "sales_lines")).clean


def _cells(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "planning_cells")


def planning_report_header(spark: SparkSession, root: str) -> DataFrame:
    """Site and date columns of each planning report."""
    return pr.planning_report_header(_cells(spark, root)).rows


def planning_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Item blocks of each planning report."""
    return pr.planning_blocks(_cells(spark, root))


def planning_sku_map(spark: SparkSession, root: str) -> DataFrame:
    """Raw → finished item codes and descriptions from the planning reports."""
    return pr.planning_sku_map(_cells(spark, root)).select(*pr.SKU_MAP_COLUMNS)


def planning_positions(spark: SparkSession, root: str) -> DataFrame:
    """Position rows per planning block and date."""
    return pr.planning_positions(_cells(spark, root)).rows


def planning_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Transfer rows per planning block, date and destination."""
    return pr.planning_transfers(_cells(spark, root))




# ---------------------------------------------------------------- star schema


def _star(spark: SparkSession, root: str) -> st.StarSchema:
    return star_for(spark, root)


def star_dim_product(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).dim_product


def star_dim_location(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).dim_location


def star_dim_vendor(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).dim_vendor


def star_dim_customer(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).dim_customer


def star_dim_date(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).dim_date


def star_fact_inbound(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).fact_inbound


def star_fact_demand(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).fact_demand


def star_fact_inventory(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).fact_inventory


def star_fact_transfers(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).fact_transfers


def orphan_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Orphan foreign-key counts of the star schema (a warning report)."""
    return st.orphan_key_report(_star(spark, root))


def fresh_star_tables(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of a star schema built from scratch (no shared materialisation)."""
    star = build_star(reports_from(spark, root))
    parts = [df.agg(F.count(F.lit(1)).alias("Rows")).select(F.lit(name).alias("Table"), "Rows")
             for name, df in star.tables().items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- planning tables


def open_demand(spark: SparkSession, root: str) -> DataFrame:
    return pl.open_demand(_star(spark, root))


def latest_supply(spark: SparkSession, root: str) -> DataFrame:
    return pl.latest_supply(_star(spark, root))


def safety_stock(spark: SparkSession, root: str) -> DataFrame:
    return pl.safety_stock(_star(spark, root))


def customer_tiers(spark: SparkSession, root: str) -> DataFrame:
    return pl.customer_tiers(_star(spark, root))


def missing_pos(spark: SparkSession, root: str) -> DataFrame:
    return pl.missing_pos(_star(spark, root))


def network_alerts(spark: SparkSession, root: str) -> DataFrame:
    return pl.network_alerts(_star(spark, root))


ALERT_CUSTOMER_COLUMNS = ["AlertID", "LocationCode", "Commodity", "CustomerKey", "CustomerName", "ShipToCode",
                          "ShipDate", "SKUKey", "SKUCode", "ProductDescription", "FlatCutRate", "OrderedQty",
                          "UnitPrice"]
ALLOCATION_COLUMNS = ["AlertID", "CustomerKey", "ShipDate", "SKUKey", "OrderedQty", "UnitPrice", "FlatCutRate",
                      "Tier", "CutRate", "SuggestedCut", "SuggestedAlloc", "FillPct", "TierRevenue", "FlatAlloc",
                      "FlatRevenue", "RevenueSaved", "HighestTier"]


def alert_customers(spark: SparkSession, root: str) -> DataFrame:
    return pl.alert_customers(_star(spark, root)).select(*ALERT_CUSTOMER_COLUMNS)


def allocation(spark: SparkSession, root: str) -> DataFrame:
    """Full tier allocation rows (with labels), input of the review screens."""
    return pl.tier_allocation(pl.alert_customers(_star(spark, root)))


def tier_allocation(spark: SparkSession, root: str) -> DataFrame:
    return allocation(spark, root).select(*ALLOCATION_COLUMNS)


def alert_revenue(spark: SparkSession, root: str) -> DataFrame:
    return pl.alert_revenue(allocation(spark, root))


def pending_inbound_daily(spark: SparkSession, root: str) -> DataFrame:
    return pl.pending_inbound_daily(_star(spark, root))


def open_demand_daily(spark: SparkSession, root: str) -> DataFrame:
    return pl.open_demand_daily(_star(spark, root))


def suggested_po(spark: SparkSession, root: str) -> DataFrame:
    return pl.suggested_po(_star(spark, root))


# ---------------------------------------------------------------- dashboard queries


def filter_options(spark: SparkSession, root: str) -> DataFrame:
    return db.filter_options(_star(spark, root))


def resolve_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return db.resolve_snapshot(_star(spark, root))


def peak_shortage_date(spark: SparkSession, root: str) -> DataFrame:
    return db.peak_shortage_date(_star(spark, root))


def dashboard_kpis(spark: SparkSession, root: str) -> DataFrame:
    return db.dashboard_kpis(_star(spark, root))


def inbound_exceptions(spark: SparkSession, root: str) -> DataFrame:
    return db.inbound_exceptions(_star(spark, root))


def supply_demand_trend(spark: SparkSession, root: str) -> DataFrame:
    return db.supply_demand_trend(_star(spark, root))


def worst_position(spark: SparkSession, root: str) -> DataFrame:
    return db.worst_position(_star(spark, root))


def sku_allocation(spark: SparkSession, root: str) -> DataFrame:
    return db.sku_allocation(_star(spark, root))


def risk_trace(spark: SparkSession, root: str) -> DataFrame:
    return db.risk_trace(_star(spark, root))


# ---------------------------------------------------------------- analyses


# ---------------------------------------------------------------- scenarios


def _scenario_allocation(spark: SparkSession, root: str) -> DataFrame:
    return sc.scenario_allocation(read_raw(spark, root, "scenario_orders"), read_raw(spark, root, "cut_policies"))


def scenario_allocation(spark: SparkSession, root: str) -> DataFrame:
    return _scenario_allocation(spark, root)


def reconcile_allocation(spark: SparkSession, root: str) -> DataFrame:
    return sc.reconcile_allocation(_scenario_allocation(spark, root))


def tier_summary(spark: SparkSession, root: str) -> DataFrame:
    return sc.tier_summary(_scenario_allocation(spark, root))


def revenue_impact(spark: SparkSession, root: str) -> DataFrame:
    return sc.revenue_impact(_scenario_allocation(spark, root))


def customer_impact(spark: SparkSession, root: str) -> DataFrame:
    return sc.customer_impact(_scenario_allocation(spark, root))


# ---------------------------------------------------------------- review screens


def alert_drilldown(spark: SparkSession, root: str) -> DataFrame:
    star = _star(spark, root)
    alerts = pl.network_alerts(star)
    return rv.alert_drilldown(pl.alert_customers(star, alerts), alerts)


def alert_overview(spark: SparkSession, root: str) -> DataFrame:
    star = _star(spark, root)
    alerts = pl.network_alerts(star)
    return rv.alert_overview(alerts, pl.alert_customers(star, alerts), pl.missing_pos(star))


def inventory_outlook(spark: SparkSession, root: str) -> DataFrame:
    star = _star(spark, root)
    alerts = pl.network_alerts(star)
    return rv.inventory_outlook(alerts, pl.alert_customers(star, alerts), pl.pending_inbound_lines(star),
                                pl.safety_stock(star))


def _overrides(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "allocation_overrides")


def apply_overrides(spark: SparkSession, root: str) -> DataFrame:
    return rv.apply_overrides(allocation(spark, root), _overrides(spark, root))


def allocation_rollup(spark: SparkSession, root: str) -> DataFrame:
    return rv.allocation_rollup(apply_overrides(spark, root))


def ship_urgency(spark: SparkSession, root: str) -> DataFrame:
    return rv.ship_urgency(pl.alert_customers(_star(spark, root)))


def search_exceptions(spark: SparkSession, root: str, text: str = "MPL1") -> DataFrame:
    """Exceptions matching a search text (default: a site prefix)."""
    found = rv.search_exceptions(db.inbound_exceptions(_star(spark, root)), text)
    return found.select("PONumber", "VendorName", "LocationCode", "DeliveryDateKey")


def risk_summary(spark: SparkSession, root: str) -> DataFrame:
    """Revenue at risk and the vendors and customers concerned."""
    return risk.risk_totals(_star(spark, root))


def risk_summary_approx(spark: SparkSession, root: str) -> DataFrame:
    """The same with estimated numbers of vendors and customers."""
    return risk.risk_totals(_star(spark, root), approximate=True)


# ---------------------------------------------------------------- packing


def _production(spark: SparkSession, root: str) -> DataFrame:
    return pk.production_remaining(read_raw(spark, root, "production_orders"), sku_aliases_for(spark, root))


def net_available_position(spark: SparkSession, root: str) -> DataFrame:
    return pk.net_available_position(_star(spark, root), _production(spark, root)).select(
        "SKUCode", "LocationCode", "Date", "InventoryOnHand", "Inbound", "Packed", "TransfersIn",
        "TransfersOut", "Demand", "NetAvailable")


def raw_material_position(spark: SparkSession, root: str) -> DataFrame:
    return pk.raw_material_position(_star(spark, root), _production(spark, root))


def sku_shortage_alerts(spark: SparkSession, root: str) -> DataFrame:
    star = _star(spark, root)
    positions = pk.net_available_position(star, _production(spark, root))
    return pk.sku_shortage_alerts(positions, star.dim_product, pl.safety_stock(star))


def _pack_runs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    star = _star(spark, root)
    production = _production(spark, root)
    positions = pk.net_available_position(star, production)
    shortages = pk.sku_shortage_alerts(positions, star.dim_product, pl.safety_stock(star))
    runs = pk.pack_schedule(shortages, star.dim_product, pk.raw_material_position(star, production),
                            read_raw(spark, root, "pack_yields"))
    return runs, positions


def pack_schedule(spark: SparkSession, root: str) -> DataFrame:
    return _pack_runs(spark, root)[0]


def pack_projection(spark: SparkSession, root: str) -> DataFrame:
    runs, positions = _pack_runs(spark, root)
    return pk.pack_projection(runs, positions, pk.stock_on_hand(star_for(spark, root)))


def pack_queue(spark: SparkSession, root: str) -> DataFrame:
    return pk.pack_queue(_pack_runs(spark, root)[0], read_raw(spark, root, "pack_approvals"))


def pack_day_status(spark: SparkSession, root: str) -> DataFrame:
    runs, positions = _pack_runs(spark, root)
    return pk.pack_day_status(runs, pk.pack_projection(runs, positions, pk.stock_on_hand(star_for(spark, root))))


# ---------------------------------------------------------------- exports and digests


def _work_folder(spark: SparkSession, root: str, name: str) -> str:
    """A folder for a job's tables in the shared checkpoint folder, per application and input."""
    app = spark.sparkContext.applicationId
    digest = hashlib.sha1(f"{app}|{os.path.abspath(root)}".encode()).hexdigest()[:16]
    return os.path.join(checkpoint_dir(spark), "cratewise-jobs", digest, name)


def alert_json_export(spark: SparkSession, root: str) -> DataFrame:
    """Alerts with their allocation lines nested, written as JSON lines and read back."""
    star = _star(spark, root)
    records = ex.alert_records(pl.network_alerts(star), allocation(spark, root))
    path = write_json_records(records, _work_folder(spark, root, "alert_json"))
    return spark.read.schema(records.schema).json(path)


def daily_briefing(spark: SparkSession, root: str) -> DataFrame:
    star = _star(spark, root)
    return ex.daily_briefing(db.dashboard_kpis(star), db.inbound_exceptions(star), br.alert_cards(star),
                             risk.risk_totals(star))


def site_briefings(spark: SparkSession, root: str) -> DataFrame:
    """The morning briefing of every planning site."""
    return br.site_briefings(_star(spark, root))


# ---------------------------------------------------------------- whole jobs


def build_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the star schema; returns the orphan-key report."""
    return jobs.build_star_schema(spark, root, _work_folder(spark, root, "star"))


def planning_run(spark: SparkSession, root: str) -> DataFrame:
    """Write the eight planning tables; returns their row counts."""
    return jobs.planning_run(spark, _star(spark, root), _work_folder(spark, root, "planning"))


def ingest_site_reports(spark: SparkSession, root: str) -> DataFrame:
    """Stage new report files; returns files and runs recorded per source."""
    out = _work_folder(spark, root, "ingest")
    jobs.ingest_site_reports(spark, root, out)
    return (spark.read.parquet(os.path.join(out, "_manifest")).groupBy("source")
            .agg(F.countDistinct("report_file").alias("files"), F.countDistinct("run_id").alias("runs")))


def incremental_star_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Fold new report files into the stored star and planning tables; returns current alerts."""
    return refresh.incremental_star_refresh(spark, root, _work_folder(spark, root, "refresh"))


def alert_history(spark: SparkSession, root: str) -> DataFrame:
    """Shortage alerts as they stood on every report day, from opening to closing."""
    return jobs.alert_history(spark, root, _work_folder(spark, root, "alert_history"))


def merge_planning_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the planning positions into the stored position table; returns the table."""
    folder = _work_folder(spark, root, "positions")
    stored = storage.read_current(spark, folder)
    merged = pr.merge_planning_snapshots(pr.planning_positions(_cells(spark, root)).rows, stored)
    storage.write_next(merged, folder)
    return storage.read_current(spark, folder)


# ---------------------------------------------------------------- streams


def override_state_stream(spark: SparkSession, root: str) -> DataFrame:
    """Current override per allocation line, kept by a stream over the edit log."""
    folder = _work_folder(spark, root, "override_stream")
    source = stream_table(spark, table_path(root, "allocation_overrides"), ovs.OVERRIDE_SCHEMA)
    state = ovs.override_state_stream(source, os.path.join(folder, "state"), os.path.join(folder, "checkpoint"))
    return state.select(*ovs.STATE_COLUMNS)


def inbound_receipt_stream(spark: SparkSession, root: str) -> DataFrame:
    """Current receipt per PO line, kept by a stream over inbound report rows."""
    folder = _work_folder(spark, root, "receipt_stream")
    source = stream_table(spark, table_path(root, "inbound_lines"), rps.raw_schema("inbound_lines"))
    state = rps.inbound_receipt_stream(source, os.path.join(folder, "state"), os.path.join(folder, "quarantine"),
                                       os.path.join(folder, "checkpoint"))
    return rps.receipt_state(state)


def open_demand_stream(spark: SparkSession, root: str) -> DataFrame:
    """Open good demand per site, commodity and ship date, kept by a stream over sales rows."""
    folder = _work_folder(spark, root, "demand_stream")
    source = stream_table(spark, table_path(root, "sales_lines"), rps.raw_schema("sales_lines"))
    state = rps.open_demand_stream(source, os.path.join(folder, "state"), os.path.join(folder, "quarantine"),
                                   os.path.join(folder, "checkpoint"))
    return rps.demand_state(state)


def staging_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected report row or file with its reason, for the data-quality review."""
    inbound = sg.clean_inbound_report(read_raw(spark, root, "inbound_lines")).quarantine
    sales = sg.clean_sales_report(read_raw(spark, root, "sales_lines")).quarantine
    planning = pr.planning_positions(_cells(spark, root)).rejected
    return (inbound.withColumn("source", F.lit("inbound_lines"))
            .unionByName(sales.withColumn("source", F.lit("sales_lines")))
            .unionByName(planning.select("report_file", F.lit(None).cast("int").alias("report_row"), "reason")
                         .withColumn("source", F.lit("planning_cells")))
            .select("source", "report_file", "report_row", "reason"))


# ---------------------------------------------------------------- follow-up lists


def vendor_fill_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Received against expected cases per vendor and week, worst fill first."""
    return fu.vendor_fill_scorecard(clean_inbound_report(spark, root))


def stock_risk(spark: SparkSession, root: str) -> DataFrame:
    """Items that run out or outlive their shelf life, per site."""
    return fu.stock_risk(_star(spark, root))


def transfer_plan(spark: SparkSession, root: str) -> DataFrame:
    """Transfers that cover short sites from spare stock, and what stays uncovered."""
    return fu.transfer_plan(_star(spark, root))


def donation_trend(spark: SparkSession, root: str) -> DataFrame:
    """Donated cases a day per site, commodity and week."""
    return fu.donation_trend(_star(spark, root))


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Good cases expected per site, commodity and day for the coming 14 days."""
    return fu.demand_forecast(_star(spark, root))


def quarantine_trend(spark: SparkSession, root: str) -> DataFrame:
    """Share of rejected report rows per site and report day, beside the previous report's."""
    cells = _cells(spark, root)
    rejected = pr.planning_positions(cells).rejected.select("report_file").distinct().withColumn("_bad", F.lit(1))
    planning = (cells.select("report_file").distinct().join(rejected, "report_file", "left")
                .select("report_file", F.lit(1).cast("bigint").alias("Total"),
                        F.coalesce("_bad", F.lit(0)).cast("bigint").alias("Rejected")))
    inbound = sg.rejected_per_file(read_raw(spark, root, "inbound_lines"), "item_no", "delivery_date")
    sales = sg.rejected_per_file(read_raw(spark, root, "sales_lines"), "item_no", "shipment_date")
    return fu.quarantine_trend(inbound.withColumn("Report", F.lit("inbound"))
                               .unionByName(sales.withColumn("Report", F.lit("sales")))
                               .unionByName(planning.withColumn("Report", F.lit("planning"))))


# ---------------------------------------------------------------- fulfilment and report changes


def lot_trace(spark: SparkSession, root: str) -> DataFrame:
    """Received lots assigned to order lines, first expired first out."""
    return ff.lot_trace(_star(spark, root), read_raw(spark, root, "pack_yields"))


def order_promises(spark: SparkSession, root: str) -> DataFrame:
    """The first day on which stock and scheduled deliveries cover each coming order line."""
    return ff.order_promises(_star(spark, root))


def pack_release(spark: SparkSession, root: str) -> DataFrame:
    """Open production orders and what the raw stock at their site can pack, approved runs first."""
    return ff.pack_release(_star(spark, root), *(read_raw(spark, root, t) for t in ("production_orders", "pack_yields", "pack_approvals")),
                           sku_aliases_for(spark, root))


def order_changes(spark: SparkSession, root: str) -> DataFrame:
    """What changed on customer orders from one daily sales report of a site to the next."""
    raw = read_raw(spark, root, "sales_lines")
    return rc.order_changes(raw, sg.stage_sales_rows(raw).clean)


def plan_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Planned good sales against ordered cases per site and days ahead."""
    return rc.plan_accuracy(_star(spark, root), pr.planning_positions(_cells(spark, root)).rows)


def short_delivery_risk(spark: SparkSession, root: str) -> DataFrame:
    """How likely each purchase-order line of the coming 14 days is to arrive short."""
    return rc.short_delivery_risk(clean_inbound_report(spark, root))
