"""From raw report tables to a materialised star schema.

``stage_reports`` stages the three report tables and parses the planning workbooks;
``build_star`` assembles the nine star tables from them. ``star_for`` builds the star
schema of a folder once per Spark application and writes it as Parquet tables in the
shared checkpoint folder; later queries read those tables, the way the dashboard reads a
published star schema instead of re-parsing every report.
"""

from __future__ import annotations

import hashlib
import os
import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratewise.operators import planning_report as pr
from cratewise.operators import star as st
from cratewise.operators.keys import checkpoint_dir
from cratewise.operators.staging import Staged, clean_inbound_report, clean_sales_report
from cratewise.sources.tables import read_raw, table_path


@dataclass(frozen=True)
class Reports:
    """Staged report tables and the parsed planning workbooks."""

    inbound: Staged
    sales: Staged
    header: pr.Parsed
    blocks: DataFrame
    sku_map: DataFrame
    positions: pr.Parsed
    transfers: DataFrame
    merged_positions: DataFrame


def parse_planning(cells: DataFrame, stored_positions: DataFrame | None = None) -> tuple:
    """Header, blocks, item map, positions, transfers and merged positions of the cells."""
    header = pr.planning_report_header(cells)
    blocks = pr.planning_blocks(cells)
    sku_map = pr.planning_sku_map(cells, blocks)
    positions = pr.planning_positions(cells, blocks, header.rows)
    transfers = pr.planning_transfers(cells, blocks, header.rows)
    merged = pr.merge_planning_snapshots(positions.rows, stored_positions)
    return header, blocks, sku_map, positions, transfers, merged


def stage_reports(inbound_raw: DataFrame, sales_raw: DataFrame, cells: DataFrame) -> Reports:
    """Stage inbound and sales rows and parse the planning cells."""
    header, blocks, sku_map, positions, transfers, merged = parse_planning(cells)
    return Reports(clean_inbound_report(inbound_raw), clean_sales_report(sales_raw), header,
                   blocks, sku_map, positions, transfers, merged)


def reports_from(spark: SparkSession, root: str) -> Reports:
    """Stage the report tables found under ``root``."""
    return stage_reports(read_raw(spark, root, "inbound_lines"), read_raw(spark, root, "sales_lines"),
                         read_raw(spark, root, "planning_cells"))


DIMENSIONS = ("dim_product", "dim_location", "dim_vendor", "dim_customer", "dim_date")


def build_dimensions(rep: Reports) -> dict[str, DataFrame]:
    """The five dimensions of the staged reports."""
    inbound, sales = rep.inbound.clean, rep.sales.clean
    return {
        "dim_product": st.dim_product(inbound, sales, rep.sku_map),
        "dim_location": st.dim_location(inbound, sales, rep.header.rows),
        "dim_vendor": st.dim_vendor(inbound),
        "dim_customer": st.dim_customer(sales),
        "dim_date": st.dim_date(inbound.select("DeliveryDate"), sales.select("ShipmentDate"),
                                sales.select("ReadyDate"), rep.positions.rows.select("SnapshotDate")),
    }


def build_facts(rep: Reports, dims: dict[str, DataFrame]) -> st.StarSchema:
    """The four facts, keyed against the given dimensions; returns the whole star."""
    inbound, sales = rep.inbound.clean, rep.sales.clean
    products, locations = dims["dim_product"], dims["dim_location"]
    aliases = st.raw_sku_aliases(rep.sku_map, products)
    return st.StarSchema(
        **dims,
        fact_inbound=st.fact_inbound(inbound, products, locations, dims["dim_vendor"], aliases),
        fact_demand=st.fact_demand(sales, products, locations, dims["dim_customer"], aliases),
        fact_inventory=st.fact_inventory(rep.merged_positions, products, locations),
        fact_transfers=st.fact_transfers(rep.transfers, rep.merged_positions, products, locations),
    )


def build_star(rep: Reports) -> st.StarSchema:
    """Assemble the five dimensions and four facts from staged reports (lazily)."""
    return build_facts(rep, build_dimensions(rep))


# Facts are partitioned by their date key when written, so date filters prune files.
FACT_PARTITIONS = {
    "Fact_Inbound": "DeliveryDateKey",
    "Fact_Demand": "ShipDateKey",
    "Fact_Inventory": "DateKey",
}

_lock = threading.Lock()
_published: dict[tuple[str, str], st.StarSchema] = {}
_staged: dict[tuple[str, str], Reports] = {}


def _state(spark: SparkSession, root: str) -> tuple[str, str]:
    """The application, and a digest of the report files under ``root`` as they are now."""
    files = [spark.read.parquet(table_path(root, name)).inputFiles()
             for name in ("sales_lines", "inbound_lines", "planning_cells")]
    return spark.sparkContext.applicationId, hashlib.sha1(repr([root, *map(sorted, files)]).encode()).hexdigest()


def _star_folder(spark: SparkSession, root: str) -> str:
    digest = hashlib.sha1("|".join(_state(spark, root)).encode()).hexdigest()[:16]
    return os.path.join(checkpoint_dir(spark), "cratewise-star", digest)


def write_by_date(df: DataFrame, key: str, path: str) -> None:
    """Write a fact partitioned by its date key, the rows of a date brought together first.

    A date then has one file, or a few when it is large, however many tasks the fact came from;
    every later query opens as many files as there are dates, not tasks times dates.
    """
    df.hint("rebalance", key).write.mode("overwrite").partitionBy(key).parquet(path)


def write_star(rep: Reports, folder: str) -> None:
    """Write the nine tables under ``folder``: dimensions first, then the facts keyed
    against the written dimensions (so no dimension is computed twice); facts are
    partitioned by date key."""
    spark = rep.blocks.sparkSession
    written = {}
    for attr, df in build_dimensions(rep).items():
        path = os.path.join(folder, st.StarSchema.TABLE_NAMES[attr])
        df.write.mode("overwrite").parquet(path)
        written[attr] = spark.read.parquet(path)
    star = build_facts(rep, written)
    for name, df in star.tables().items():
        if name in FACT_PARTITIONS:
            write_by_date(df, FACT_PARTITIONS[name], os.path.join(folder, name))
        elif name.startswith("Fact_"):
            df.write.mode("overwrite").parquet(os.path.join(folder, name))


def read_star(spark: SparkSession, folder: str) -> st.StarSchema:
    """Read a star schema written by ``write_star``, columns bound by name."""
    tables = {}
    for attr, name in st.StarSchema.TABLE_NAMES.items():
        tables[attr] = spark.read.parquet(os.path.join(folder, name))
    return st.StarSchema(**tables)


def publish_staged(rep: Reports, folder: str) -> Reports:
    """Write the staged tables under ``folder`` and return them read back.

    Every dimension and fact reads the staged tables; writing them once cuts the lineage so
    the report parsing is not repeated for each of the nine star tables.
    """
    spark = rep.blocks.sparkSession
    parts = {
        "inbound": rep.inbound.clean, "sales": rep.sales.clean, "header": rep.header.rows,
        "sku_map": rep.sku_map, "positions": rep.positions.rows, "transfers": rep.transfers,
    }
    back = {}
    for name, df in parts.items():
        path = os.path.join(folder, name)
        df.write.mode("overwrite").parquet(path)
        back[name] = spark.read.parquet(path)
    return Reports(
        inbound=Staged(back["inbound"], rep.inbound.quarantine),
        sales=Staged(back["sales"], rep.sales.quarantine),
        header=pr.Parsed(back["header"], rep.header.rejected),
        blocks=rep.blocks, sku_map=back["sku_map"],
        positions=pr.Parsed(back["positions"], rep.positions.rejected),
        transfers=back["transfers"], merged_positions=pr.newest_report_rows(back["positions"]))


def star_for(spark: SparkSession, root: str) -> st.StarSchema:
    """The star schema of the report tables under ``root``, built once per application and again
    when report files arrive."""
    key = _state(spark, root)
    with _lock:
        star = _published.get(key)
        if star is None:
            folder = _star_folder(spark, root)
            staged = publish_staged(reports_from(spark, root), os.path.join(folder, "staged"))
            write_star(staged, folder)
            star = read_star(spark, folder)
            _published[key] = star
            _staged[key] = staged
    return _reordered(star)


def staged_for(spark: SparkSession, root: str) -> Reports:
    """The staged report tables behind ``star_for(spark, root)``."""
    star_for(spark, root)
    return _staged[_state(spark, root)]


def sku_aliases_for(spark: SparkSession, root: str) -> DataFrame:
    """Finished → raw item code table of the published star schema."""
    return st.raw_sku_aliases(staged_for(spark, root).sku_map, star_for(spark, root).dim_product)


def _reordered(star: st.StarSchema) -> st.StarSchema:
    """Put partition columns back in their declared place after a partitioned read."""
    order = {
        "fact_inbound": ["report_file", "report_row", "DeliveryDateKey", "SKUKey", "LocationKey",
                         "VendorKey", "PONumber", "ExpectedQty", "ReceivedQty", "ReceiptStatus",
                         "TimeReceived"],
        "fact_demand": ["report_file", "report_row", "ShipDateKey", "ReadyDateKey", "SKUKey",
                        "LocationKey", "CustomerKey", "SalesOrderNumber", "OriginalQty",
                        "OutstandingQty", "UnitPrice", "AllocatedFlag", "SalesType"],
        "fact_inventory": ["report_file", "StartRow", "DateKey", "SKUKey", "LocationKey",
                           *pr.MEASURES],
    }
    tables = {}
    for attr in st.StarSchema.TABLE_NAMES:
        df = getattr(star, attr)
        if attr in order:
            df = df.select(*[F.col(c).cast("int") if c.endswith("DateKey") else F.col(c)
                             for c in order[attr]])
        tables[attr] = df
    return st.StarSchema(**tables)
