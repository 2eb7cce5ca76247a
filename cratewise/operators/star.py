"""Star schema: five dimensions and four facts built from the staged reports.

Dimensions carry dense surrogate keys; facts look their codes up by exact match, with -1 for
an unmatched or missing code. Fact-to-dimension joins are plain equi-joins: adaptive query
execution measures each dimension at run time and broadcasts it only when it is small,
otherwise it falls back to a shuffle join, so no dimension is broadcast on trust.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratewise.functions.text import date_key, strip_ws
from cratewise.operators.keys import with_dense_key
from cratewise.operators.planning_report import MEASURES, TRANSFER_DESTINATIONS

UNMATCHED = -1


@dataclass(frozen=True)
class StarSchema:
    """The nine star tables."""

    dim_product: DataFrame
    dim_location: DataFrame
    dim_vendor: DataFrame
    dim_customer: DataFrame
    dim_date: DataFrame
    fact_inbound: DataFrame
    fact_demand: DataFrame
    fact_inventory: DataFrame
    fact_transfers: DataFrame

    TABLE_NAMES = {
        "dim_product": "Dim_Product",
        "dim_location": "Dim_Location",
        "dim_vendor": "Dim_Vendor",
        "dim_customer": "Dim_Customer",
        "dim_date": "Dim_Date",
        "fact_inbound": "Fact_Inbound",
        "fact_demand": "Fact_Demand",
        "fact_inventory": "Fact_Inventory",
        "fact_transfers": "Fact_Transfers",
    }

    def tables(self) -> dict[str, DataFrame]:
        """Tables by their published names (``Dim_Product`` …)."""
        return {self.TABLE_NAMES[f.name]: getattr(self, f.name) for f in fields(self)}

    def register_views(self) -> None:
        """Expose every table as a temporary view under its published name."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)


def _first_by_row(df: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Values of the first row per ``key`` in ``(report_file, report_row)`` order."""
    order = F.struct("report_file", "report_row")
    first = F.min_by(F.struct(*values), order)
    return df.groupBy(key).agg(first.alias("_first")).select(key, *[F.col("_first." + v).alias(v) for v in values])


def _nullif_blank(c: Column) -> Column:
    return F.when(c != "", c)


def product_attributes(description: Column, code: Column) -> list[Column]:
    """Commodity, pack weight, count, grade and product group parsed from a planning item."""
    return [
        F.when(description.rlike(r"^[^-]"),
               strip_ws(F.regexp_extract(description, r"^([^-]+)", 1))).alias("Commodity"),
        _nullif_blank(F.regexp_extract(description, r"(\d+(?:\.\d+)?)\s*lb", 1))
        .cast("double").alias("PackWeight"),
        _nullif_blank(F.regexp_extract(description, r"(\d+)ct", 1)).try_cast("int").alias("CountCt"),
        _nullif_blank(F.regexp_extract(description, r"(No\d+)", 1)).alias("Grade"),
        product_group(code),
    ]


def product_group(code: Column) -> Column:
    """Capital letters after a leading ``RT`` of a raw item code, else null."""
    return _nullif_blank(F.regexp_extract(code, r"^RT([A-Z]+)", 1)).alias("ProductGroup")


PRODUCT_COLUMNS = ["SKUCode", "FinSKUCode", "ProductDescription", "Commodity", "PackWeight",
                   "CountCt", "Grade", "ProductGroup"]


def dim_product(inbound: DataFrame, sales: DataFrame, sku_map: DataFrame) -> DataFrame:
    """Products by priority: planning items, then inbound-only codes, then unknown sales codes.

    Keys follow that priority and, within it, the order in which a code first appears
    (planning block, then report row), so "the last planning item with a finished code" is
    the one whose first block comes last.
    """
    desc = F.col("ProductDescription")
    planned = sku_map.select(F.col("RawSKUCode").alias("SKUCode"), "FinSKUCode", desc,
                             *product_attributes(desc, F.col("RawSKUCode")),
                             F.lit(1).alias("_prio"), F.col("FirstFile").alias("_f"),
                             F.col("FirstRow").alias("_r"))
    inbound_first = _first_by_row(inbound.filter(F.col("SKUCode").isNotNull()), "SKUCode",
                                  ["ProductDescription", "Commodity", "report_file", "report_row"])
    inbound_only = (inbound_first.join(planned.select("SKUCode"), "SKUCode", "left_anti")
                    .select("SKUCode", F.col("SKUCode").alias("FinSKUCode"), "ProductDescription",
                            "Commodity", F.lit(None).cast("double").alias("PackWeight"),
                            F.lit(None).cast("int").alias("CountCt"),
                            F.lit(None).cast("string").alias("Grade"),
                            product_group(F.col("SKUCode")), F.lit(2).alias("_prio"),
                            F.col("report_file").alias("_f"), F.col("report_row").alias("_r")))
    known = planned.select("SKUCode").unionByName(inbound_only.select("SKUCode")).unionByName(
        sku_map.select(F.col("FinSKUCode").alias("SKUCode")))
    sales_first = _first_by_row(sales.filter(F.col("SKUCode").isNotNull()), "SKUCode",
                                ["report_file", "report_row"])
    sales_only = (sales_first.join(known, "SKUCode", "left_anti")
                  .select("SKUCode", F.col("SKUCode").alias("FinSKUCode"),
                          F.lit(None).cast("string").alias("ProductDescription"),
                          F.lit(None).cast("string").alias("Commodity"),
                          F.lit(None).cast("double").alias("PackWeight"),
                          F.lit(None).cast("int").alias("CountCt"),
                          F.lit(None).cast("string").alias("Grade"),
                          F.lit(None).cast("string").alias("ProductGroup"),
                          F.lit(3).alias("_prio"), F.col("report_file").alias("_f"),
                          F.col("report_row").alias("_r")))
    products = planned.unionByName(inbound_only).unionByName(sales_only)
    keyed = with_dense_key(products, "SKUKey", ["_prio", "_f", "_r", "SKUCode"])
    return keyed.select("SKUKey", *PRODUCT_COLUMNS)


def location_type(code: Column) -> Column:
    """MPL for planning sites, DC for direct ship, Customer for ship-to codes, else Unknown."""
    u = F.upper(code)
    return (F.when(u.startswith("MPL"), F.lit("MPL"))
            .when(u == F.lit("DIRECT"), F.lit("DC"))
            .when(u.rlike(r"^[A-Z]{2,}\d"), F.lit("Customer"))
            .otherwise(F.lit("Unknown")))


def dim_location(inbound: DataFrame, sales: DataFrame, planning_header: DataFrame) -> DataFrame:
    """Every site, ship-to and transfer destination code, keyed in ascending code order."""
    spark = inbound.sparkSession
    destinations = spark.createDataFrame([(d,) for d in TRANSFER_DESTINATIONS], "LocationCode string")
    codes = (inbound.select("LocationCode")
             .unionByName(sales.select("LocationCode"))
             .unionByName(sales.select(F.col("ShipToCode").alias("LocationCode")))
             .unionByName(planning_header.select("LocationCode"))
             .unionByName(destinations)
             .filter(F.col("LocationCode").isNotNull()).distinct())
    keyed = with_dense_key(codes, "LocationKey", ["LocationCode"])
    return keyed.select("LocationKey", "LocationCode", location_type(F.col("LocationCode")).alias("LocationType"),
                        F.lit(None).cast("string").alias("Region"))


def vendor_names(inbound: DataFrame) -> DataFrame:
    """The name on the first report row of each vendor code."""
    return _first_by_row(inbound.filter(F.col("VendorCode").isNotNull()), "VendorCode", ["VendorName"])


def dim_vendor(inbound: DataFrame) -> DataFrame:
    """One name per vendor code: the name on the code's first report row; keys in code order."""
    return with_dense_key(vendor_names(inbound), "VendorKey", ["VendorCode"]).select("VendorKey", "VendorCode", "VendorName")


def dim_customer(sales: DataFrame) -> DataFrame:
    """One name and type per ship-to code, from the code's first report row; keys in code order."""
    first = _first_by_row(sales.filter(F.col("ShipToCode").isNotNull()), "ShipToCode",
                          ["CustomerName", "SalesType"])
    return (with_dense_key(first, "CustomerKey", ["ShipToCode"])
            .select("CustomerKey", "ShipToCode", "CustomerName", F.col("SalesType").alias("CustomerType")))


def dim_date(*dates: Column | DataFrame) -> DataFrame:
    """Calendar from the earliest to the latest date of the given one-column DataFrames.

    Having no valid date at all fails the job when it runs.
    """
    frames = [d.toDF("Date") for d in dates]
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    bounds = union.agg(F.min("Date").alias("lo"), F.max("Date").alias("hi"))
    checked = bounds.select(
        F.when(F.col("lo").isNull(), F.raise_error(F.lit("no valid date to build the calendar")))
        .otherwise(F.col("lo")).cast("date").alias("lo"), "hi")
    d = F.col("Date")
    return (checked.select(F.explode(F.sequence("lo", "hi")).alias("Date"))
            .select(date_key(d).alias("DateKey"), d,
                    F.dayofmonth(d).alias("Day"), F.weekofyear(d).alias("Week"),
                    F.month(d).alias("Month"), F.date_format(d, "MMMM").alias("MonthName"),
                    F.concat(F.lit("FY"), F.date_format(d, "yy"), F.lit("-M"), F.date_format(d, "MM"))
                    .alias("FiscalMonth"),
                    F.concat(F.year(d).cast("string"), F.lit("Q"), F.quarter(d).cast("string"))
                    .alias("FiscalQuarter"),
                    F.year(d).alias("FiscalYear")))


def lookup_key(df: DataFrame, code_col: str, dim: DataFrame, dim_code: str, dim_key: str,
               alias: str | None = None) -> DataFrame:
    """Add the surrogate key of ``code_col`` from ``dim``; unmatched or null gives -1."""
    out = alias or dim_key
    lookup = dim.select(F.col(dim_code).alias("_code"), F.col(dim_key).alias("_key"))
    return (df.join(lookup, df[code_col] == lookup["_code"], "left")
            .withColumn(out, F.coalesce(F.col("_key"), F.lit(UNMATCHED).cast("bigint")))
            .drop("_code", "_key"))


def raw_sku_aliases(sku_map: DataFrame, products: DataFrame) -> DataFrame:
    """Finished code → raw code; when several items share a finished code the last key wins."""
    keyed = sku_map.join(products.select(F.col("SKUCode").alias("RawSKUCode"), "SKUKey"), "RawSKUCode")
    return keyed.groupBy("FinSKUCode").agg(F.max_by("RawSKUCode", "SKUKey").alias("_raw"))


def resolve_raw_sku(df: DataFrame, aliases: DataFrame, code_col: str = "SKUCode") -> DataFrame:
    """Replace finished item codes by their raw code; other codes pass unchanged."""
    joined = df.join(aliases, df[code_col] == aliases["FinSKUCode"], "left")
    return joined.withColumn(code_col, F.coalesce(F.col("_raw"), F.col(code_col))).drop("FinSKUCode", "_raw")


def fact_inbound(inbound: DataFrame, products: DataFrame, locations: DataFrame,
                 vendors: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each staged PO line with delivery date, item, site and vendor keys."""
    df = resolve_raw_sku(inbound, aliases)
    df = lookup_key(df, "SKUCode", products, "SKUCode", "SKUKey")
    df = lookup_key(df, "LocationCode", locations, "LocationCode", "LocationKey")
    df = lookup_key(df, "VendorCode", vendors, "VendorCode", "VendorKey")
    return df.select("report_file", "report_row", date_key("DeliveryDate").alias("DeliveryDateKey"),
                     "SKUKey", "LocationKey", "VendorKey", "PONumber", "ExpectedQty", "ReceivedQty",
                     "ReceiptStatus", "TimeReceived")


def fact_demand(sales: DataFrame, products: DataFrame, locations: DataFrame,
                customers: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each staged sales line with ship date, ready date, item, site and customer keys."""
    df = resolve_raw_sku(sales, aliases)
    df = lookup_key(df, "SKUCode", products, "SKUCode", "SKUKey")
    df = lookup_key(df, "LocationCode", locations, "LocationCode", "LocationKey")
    df = lookup_key(df, "ShipToCode", customers, "ShipToCode", "CustomerKey")
    return df.select("report_file", "report_row", date_key("ShipmentDate").alias("ShipDateKey"),
                     F.coalesce(date_key("ReadyDate"), F.lit(0)).alias("ReadyDateKey"),
                     "SKUKey", "LocationKey", "CustomerKey", "SalesOrderNumber", "OriginalQty",
                     "OutstandingQty", "UnitPrice", "AllocatedFlag", "SalesType")


def fact_inventory(merged_positions: DataFrame, products: DataFrame, locations: DataFrame) -> DataFrame:
    """One position row per winning report block × date, with date, item and site keys."""
    df = lookup_key(merged_positions, "SKUCode", products, "SKUCode", "SKUKey")
    df = lookup_key(df, "LocationCode", locations, "LocationCode", "LocationKey")
    return df.select("report_file", "StartRow", date_key("SnapshotDate").alias("DateKey"),
                     "SKUKey", "LocationKey", *MEASURES)


def fact_transfers(transfers: DataFrame, merged_positions: DataFrame, products: DataFrame,
                   locations: DataFrame) -> DataFrame:
    """Transfers from the winning report of each site × item × date, with their keys."""
    winners = merged_positions.select(
        "report_file", F.col("LocationCode").alias("OriginLocationCode"), "SKUCode",
        F.col("SnapshotDate").alias("ShipDate")).distinct()
    df = transfers.join(winners, ["report_file", "OriginLocationCode", "SKUCode", "ShipDate"], "left_semi")
    df = lookup_key(df, "SKUCode", products, "SKUCode", "SKUKey")
    df = lookup_key(df, "OriginLocationCode", locations, "LocationCode", "LocationKey", "OriginLocationKey")
    df = lookup_key(df, "DestLocationCode", locations, "LocationCode", "LocationKey", "DestLocationKey")
    return df.select("report_file", "StartRow", date_key("ShipDate").alias("ShipDateKey"), "SKUKey",
                     "OriginLocationKey", "DestLocationKey", "TransferQty")


# Foreign keys checked by the orphan report: (fact, key column, dimension, dimension key).
ORPHAN_CHECKS = [
    ("Fact_Inbound", "SKUKey", "Dim_Product", "SKUKey"),
    ("Fact_Inbound", "LocationKey", "Dim_Location", "LocationKey"),
    ("Fact_Inbound", "DeliveryDateKey", "Dim_Date", "DateKey"),
    ("Fact_Inbound", "VendorKey", "Dim_Vendor", "VendorKey"),
    ("Fact_Demand", "SKUKey", "Dim_Product", "SKUKey"),
    ("Fact_Demand", "LocationKey", "Dim_Location", "LocationKey"),
    ("Fact_Demand", "ShipDateKey", "Dim_Date", "DateKey"),
    ("Fact_Inventory", "SKUKey", "Dim_Product", "SKUKey"),
    ("Fact_Inventory", "LocationKey", "Dim_Location", "LocationKey"),
    ("Fact_Inventory", "DateKey", "Dim_Date", "DateKey"),
]


def orphan_key_report(star: StarSchema) -> DataFrame:
    """Fact rows per checked foreign key whose value finds no dimension row (-1 included)."""
    tables = star.tables()
    parts = []
    for fact, key, dim, dim_key in ORPHAN_CHECKS:
        keys = tables[dim].select(F.col(dim_key).alias(key)).distinct()
        orphans = tables[fact].select(key).join(keys, key, "left_anti")
        parts.append(orphans.agg(F.count(F.lit(1)).alias("OrphanRows"))
                     .select(F.lit(fact).alias("FactTable"), F.lit(key).alias("KeyColumn"), "OrphanRows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
