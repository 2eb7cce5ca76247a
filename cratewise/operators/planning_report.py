"""Parsing of planning report workbooks from their cell table.

A planning report (sheet ``Report``) holds one site: cell (1, 6) reads ``Location: <site>``
and row 2 holds the report's dates from column 7. From row 4 the sheet is a sequence of
29-row item blocks: column 3 holds the raw item code, column 4 the finished code, column 6 a
``RAW|FIN (description)`` label, and rows +1..+28 the measures by date column.

Everything here is a join or an aggregate over the cell table keyed by ``report_file``, so
files are parsed in parallel and no file is ever collected. The only sequential rule, block
detection, runs as an array fold over one file's candidate rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cratewise.functions.text import clean_text, strip_ws

REPORT_SHEET = "Report"
LOCATION_CELL = (1, 6)
DATE_ROW = 2
FIRST_DATE_COL = 7
FIRST_BLOCK_ROW = 4
BLOCK_SIZE = 29
RAW_CODE_COL, FIN_CODE_COL, LABEL_COL = 3, 4, 6

# Row offsets of the ten position measures inside an item block.
MEASURE_OFFSETS = {
    "InventoryOnHand": 1,
    "TransfersInExpected": 2,
    "TransfersInReceived": 3,
    "InboundExpected": 4,
    "InboundReceived": 5,
    "TotalSupply": 8,
    "GoodSalesShipping": 9,
    "Donations": 15,
    "TransferShippingOut": 16,
    "NetAvailable": 27,
}
MEASURES = list(MEASURE_OFFSETS)
# Transfer rows at offsets 17..25 ship to these nine destinations, in this order.
TRANSFER_DESTINATIONS = [
    "MPL1", "MPL2_INV", "MPL3", "MPL6-B", "MPL8", "MPL9", "MPLW", "FOURSEASON", "FRE-AB",
]
FIRST_TRANSFER_OFFSET = 17

_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}([ T]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$"
_NUMBER_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_LABEL_DESCRIPTION = r"\((.+)\)$"

POSITION_COLUMNS = ["report_file", "StartRow", "LocationCode", "SKUCode", "SnapshotDate", *MEASURES]
TRANSFER_COLUMNS = ["report_file", "StartRow", "OriginLocationCode", "DestLocationCode",
                    "SKUCode", "ShipDate", "TransferQty"]


@dataclass(frozen=True)
class Parsed:
    """A parsed table and the files it rejected (``report_file, reason``)."""

    rows: DataFrame
    rejected: DataFrame


def report_sheet(cells: DataFrame) -> DataFrame:
    """Cells of the ``Report`` sheet only."""
    return cells.filter(F.col("sheet") == F.lit(REPORT_SHEET)).select(
        "report_file", "row", "col", "value")


def planning_report_header(cells: DataFrame) -> Parsed:
    """Site and date columns of each report: one row per file and date column.

    A file with no parseable date in row 2 is left out and listed as rejected.
    """
    rep = report_sheet(cells)
    files = rep.select("report_file").distinct()
    loc_cell = rep.filter((F.col("row") == LOCATION_CELL[0]) & (F.col("col") == LOCATION_CELL[1]))
    location = (files.join(loc_cell.select("report_file", "value"), "report_file", "left")
                .select("report_file",
                        F.when(F.col("value").contains(":"),
                               strip_ws(F.substring_index("value", ":", -1)))
                        .otherwise(F.lit("UNKNOWN")).alias("LocationCode")))
    text = strip_ws("value")
    dates = (rep.filter((F.col("row") == DATE_ROW) & (F.col("col") >= FIRST_DATE_COL))
             .select("report_file", F.col("col").alias("DateCol"),
                     F.when(text.rlike(_DATE_TEXT),
                            F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))
                     .alias("SnapshotDate"))
             .filter(F.col("SnapshotDate").isNotNull()))
    header = location.join(dates, "report_file").select(
        "report_file", "LocationCode", F.col("DateCol").cast("int"), "SnapshotDate")
    rejected = (files.join(dates.select("report_file").distinct(), "report_file", "left_anti")
                .withColumn("reason", F.lit("no date columns")))
    return Parsed(header, rejected)


def planning_blocks(cells: DataFrame) -> DataFrame:
    """Item blocks of each report by the sequential block rule.

    Scanning rows from 4 while ``row + 29 <= n + 1`` (``n`` = last used row + 1), a row with
    a non-blank column 3 starts a block and the scan jumps 29 rows; blank rows advance by
    one. Because blank rows only advance the scan, the rule equals a fold over the sorted
    candidate rows that accepts a candidate once it is at or past the end of the previous
    block. The fold runs per file inside one aggregate, so it is distributed by file.
    """
    rep = report_sheet(cells)
    last_row = rep.groupBy("report_file").agg((F.max("row") + 1).alias("_n"))
    candidates = (rep.filter((F.col("col") == RAW_CODE_COL) & (F.col("row") >= FIRST_BLOCK_ROW))
                  .select("report_file", "row", clean_text("value").alias("RawCode"))
                  .filter(F.col("RawCode").isNotNull())
                  .join(last_row, "report_file")
                  .filter(F.col("row") + BLOCK_SIZE <= F.col("_n") + 1))
    per_file = candidates.groupBy("report_file").agg(
        F.array_sort(F.collect_set("row")).alias("_rows"))
    start = F.struct(F.lit(-1).alias("next"), F.array().cast("array<int>").alias("starts"))
    folded = F.aggregate(
        "_rows", start,
        lambda acc, r: F.when(
            r >= acc["next"],
            F.struct((r + BLOCK_SIZE).alias("next"), F.array_append(acc["starts"], r).alias("starts")),
        ).otherwise(acc),
    )
    starts = per_file.select("report_file", F.posexplode(folded["starts"]).alias("_pos", "StartRow"))
    return (starts.join(candidates.select("report_file", F.col("row").alias("StartRow"), "RawCode"),
                        ["report_file", "StartRow"])
            .select("report_file", F.col("StartRow").cast("int"), "RawCode",
                    (F.col("_pos") + 1).cast("int").alias("BlockNo")))


def _block_label_cells(cells: DataFrame, blocks: DataFrame) -> DataFrame:
    rep = report_sheet(cells).filter(F.col("col").isin(FIN_CODE_COL, LABEL_COL))
    pivoted = (rep.groupBy("report_file", "row")
               .agg(F.max(F.when(F.col("col") == FIN_CODE_COL, F.col("value"))).alias("_fin"),
                    F.max(F.when(F.col("col") == LABEL_COL, F.col("value"))).alias("_label")))
    return blocks.join(pivoted.withColumnRenamed("row", "StartRow"),
                       ["report_file", "StartRow"], "left")


def block_labels(cells: DataFrame, blocks: DataFrame) -> DataFrame:
    """Raw code, finished code (default the raw code) and description of every block."""
    labelled = _block_label_cells(cells, blocks)
    described = F.regexp_extract("_label", _LABEL_DESCRIPTION, 1)
    return labelled.select(
        "report_file", "StartRow",
        F.col("RawCode").alias("RawSKUCode"),
        F.coalesce(clean_text("_fin"), F.col("RawCode")).alias("FinSKUCode"),
        F.when(F.col("_label").rlike(_LABEL_DESCRIPTION), described)
        .otherwise(F.col("_label")).alias("ProductDescription"),
    )


def planning_sku_map(cells: DataFrame, blocks: DataFrame | None = None) -> DataFrame:
    """Raw item code → finished code and description; the first block by file, row wins."""
    blocks = planning_blocks(cells) if blocks is None else blocks
    return first_block_per_item(block_labels(cells, blocks))


SKU_MAP_COLUMNS = ["RawSKUCode", "FinSKUCode", "ProductDescription"]


def first_block_per_item(per_block: DataFrame) -> DataFrame:
    """One row per raw code: the block that comes first by report file, then start row.

    ``FirstFile`` and ``FirstRow`` locate that block; products are numbered in that order.
    """
    order = F.struct("report_file", "StartRow")
    first = F.min_by(F.struct("FinSKUCode", "ProductDescription", "report_file", "StartRow"), order)
    return (per_block.groupBy("RawSKUCode").agg(first.alias("_first"))
            .select("RawSKUCode", "_first.FinSKUCode", "_first.ProductDescription",
                    F.col("_first.report_file").alias("FirstFile"), F.col("_first.StartRow").alias("FirstRow")))


def _read_offsets() -> F.Column:
    """Row offsets the parser reads, as a literal array: ten measures and nine transfer rows."""
    items = [(off, name, None) for name, off in MEASURE_OFFSETS.items()]
    items += [(FIRST_TRANSFER_OFFSET + i, None, dest) for i, dest in enumerate(TRANSFER_DESTINATIONS)]
    return F.array(*[
        F.struct(F.lit(off).alias("offset"), F.lit(name).cast("string").alias("measure"),
                 F.lit(dest).cast("string").alias("dest"))
        for off, name, dest in items
    ])


def _block_values(cells: DataFrame, blocks: DataFrame, header: DataFrame) -> DataFrame:
    """Numeric cell values at the read offsets of each block × date column.

    Block rows are expanded to ``(file, row)`` and equi-joined to the cells, so the join is
    distributed on the file and row; absent cells simply find no match.
    """
    block_rows = (blocks.select("report_file", "StartRow", F.explode(_read_offsets()).alias("_o"))
                  .select("report_file", "StartRow", "_o.*")
                  .withColumn("row", F.col("StartRow") + F.col("offset")))
    values = report_sheet(cells).filter(F.col("col") >= FIRST_DATE_COL)
    dated = values.join(header.select("report_file", F.col("DateCol").alias("col"), "SnapshotDate"),
                        ["report_file", "col"])
    text = strip_ws("value")
    return (block_rows.join(dated, ["report_file", "row"])
            .select("report_file", "StartRow", "offset", "measure", "dest", F.col("col").alias("DateCol"),
                    "SnapshotDate",
                    F.when(text == "", F.lit(0.0))
                    .when(text.rlike(_NUMBER_TEXT), text.try_cast("double")).alias("num"),
                    ((text != "") & ~text.rlike(_NUMBER_TEXT)).alias("_bad")))


def _rejected_files(values: DataFrame) -> DataFrame:
    return (values.filter(F.col("_bad")).select("report_file").distinct()
            .withColumn("reason", F.lit("non-numeric measure cell")))


def planning_positions(cells: DataFrame, blocks: DataFrame | None = None,
                       header: DataFrame | None = None) -> Parsed:
    """One position row per block × date column with the ten measures (blank cells are 0).

    A non-numeric value in a cell the parser reads (such as ``#REF!``) rejects its whole
    file, which is listed with the dateless files. Repeated blocks of an item all appear.
    """
    blocks = planning_blocks(cells) if blocks is None else blocks
    head = planning_report_header(cells)
    header = head.rows if header is None else header
    values = _block_values(cells, blocks, header)
    rejected = _rejected_files(values)
    measures = (values.filter(F.col("measure").isNotNull())
                .groupBy("report_file", "StartRow", "DateCol")
                .agg(*[F.sum(F.when(F.col("measure") == m, F.col("num"))).alias(m) for m in MEASURES]))
    grid = blocks.select("report_file", "StartRow", F.col("RawCode").alias("SKUCode")).join(
        header.select("report_file", "LocationCode", "DateCol", "SnapshotDate"), "report_file")
    rows = (grid.join(rejected.select("report_file"), "report_file", "left_anti")
            .join(measures, ["report_file", "StartRow", "DateCol"], "left")
            .select("report_file", "StartRow", "LocationCode", "SKUCode", "SnapshotDate",
                    *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in MEASURES]))
    return Parsed(rows, head.rejected.unionByName(rejected))


def planning_transfers(cells: DataFrame, blocks: DataFrame | None = None,
                       header: DataFrame | None = None) -> DataFrame:
    """Origin → destination transfer rows of each block × date; zero quantities drop out.

    Offsets 17..25 ship to the nine fixed destinations. Negative quantities are kept.
    Files rejected by ``planning_positions`` are left out here as well.
    """
    blocks = planning_blocks(cells) if blocks is None else blocks
    header = planning_report_header(cells).rows if header is None else header
    values = _block_values(cells, blocks, header)
    rejected = _rejected_files(values)
    origin = header.select("report_file", F.col("LocationCode").alias("OriginLocationCode")).distinct()
    return (values.filter(F.col("dest").isNotNull() & (F.col("num") != 0))
            .join(rejected.select("report_file"), "report_file", "left_anti")
            .join(blocks.select("report_file", "StartRow", F.col("RawCode").alias("SKUCode")),
                  ["report_file", "StartRow"])
            .join(origin, "report_file")
            .select("report_file", "StartRow", "OriginLocationCode",
                    F.col("dest").alias("DestLocationCode"), "SKUCode",
                    F.col("SnapshotDate").alias("ShipDate"), F.col("num").alias("TransferQty")))


def newest_report_rows(positions: DataFrame) -> DataFrame:
    """Rows of the newest report (greatest file name) for each site × item × date."""
    w = Window.partitionBy("LocationCode", "SKUCode", "SnapshotDate")
    return (positions.withColumn("_newest", F.max("report_file").over(w))
            .filter(F.col("report_file") == F.col("_newest")).drop("_newest"))


def merge_planning_snapshots(new_positions: DataFrame,
                             stored: DataFrame | None = None) -> DataFrame:
    """Upsert positions so each site × item × date keeps the figures of its newest report.

    ``stored`` is the current position table, if any. A report loaded again replaces its
    own rows rather than adding to them, and the result does not depend on arrival order.
    """
    rows = new_positions.select(*POSITION_COLUMNS)
    if stored is not None:
        kept = stored.join(rows.select("report_file").distinct(), "report_file", "left_anti")
        rows = kept.select(*POSITION_COLUMNS).unionByName(rows)
    rows = rows.dropDuplicates(["report_file", "StartRow", "SnapshotDate"])
    return newest_report_rows(rows)
