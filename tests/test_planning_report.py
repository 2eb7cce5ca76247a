"""Planning report parsing from a made-up cell table with the usual report defects."""

from __future__ import annotations

import datetime as dt

import pytest

from cratewise.operators import planning_report as pr

A = "planning/MPL1/2026-03-02.xlsm"
B = "planning/MPL2/2026-03-02.xlsm"
C = "planning/MPL3/2026-03-02.xlsm"
D = "planning/MPL1/2026-03-03.xlsm"


def header(file, location, dates):
    cells = [(file, "Report", 1, 6, location)]
    cells += [(file, "Report", 2, 7 + i, d) for i, d in enumerate(dates)]
    return cells


def block(file, start, raw, fin, label, values):
    cells = [(file, "Report", start, 3, raw)]
    if fin is not None:
        cells.append((file, "Report", start, 4, fin))
    if label is not None:
        cells.append((file, "Report", start, 6, label))
    cells += [(file, "Report", start + off, col, v) for (off, col), v in values.items()]
    return cells


@pytest.fixture(scope="module")
def cells(spark):
    rows = header(A, "Location: MPL1 ", ["2026-03-02", "2026-03-03 00:00:00", "Total", "n/a"])
    rows += block(A, 4, " RTAA1 ", "FTAA1", "RTAA1|FTAA1 (Alpha - 10lb 20ct No1)",
                  {(1, 7): "10", (8, 7): "12.5", (27, 7): "-3", (17, 7): "-5", (18, 8): "0", (1, 9): "99"})
    rows += block(A, 35, "RTBB2", None, "Beta stuff", {(1, 8): "7"})
    rows.append((A, "Report", 40, 3, "check"))          # a stray note inside the second block
    rows += block(A, 64, "RTAA1", "FTAA1", "RTAA1|FTAA1 (Alpha repeat)", {(9, 7): "4"})
    rows += block(A, 93, "RTCC3", "FTCC3", "x (Gamma (big) No2)", {(27, 8): "1"})
    rows.append((A, "Report", 120, 5, "Notes"))          # last block is one row short
    rows.append((A, "Notes", 0, 0, "free text"))
    rows += header(B, "MPL2", ["n/a"])
    rows += block(B, 4, "RTAA1", "FTAA1", "RTAA1|FTAA1 (Alpha)", {(1, 7): "1"})
    rows.append((B, "Report", 40, 5, "end"))
    rows += header(C, "Location: MPL3", ["2026-03-02"])
    rows += block(C, 4, "RTAA1", "FTAA1", "RTAA1|FTAA1 (Alpha)", {(1, 7): "#REF!"})
    rows.append((C, "Report", 40, 5, "end"))
    rows += header(D, "Location:MPL1", ["2026-03-03"])
    rows += block(D, 4, "RTAA1", "FTAA1", "RTAA1|FTAA1 (Alpha new)", {(1, 7): "11"})
    rows.append((D, "Report", 40, 5, "end"))
    return spark.createDataFrame(rows, "report_file string, sheet string, row int, col int, value string")


def test_header(cells):
    parsed = pr.planning_report_header(cells)
    rows = sorted((r.report_file, r.LocationCode, r.DateCol, r.SnapshotDate) for r in parsed.rows.collect())
    assert rows == sorted([(A, "MPL1", 7, dt.date(2026, 3, 2)), (A, "MPL1", 8, dt.date(2026, 3, 3)),
                           (C, "MPL3", 7, dt.date(2026, 3, 2)), (D, "MPL1", 7, dt.date(2026, 3, 3))])
    assert [r.report_file for r in parsed.rejected.collect()] == [B]


def test_blocks(cells):
    rows = sorted((r.report_file, r.StartRow, r.RawCode, r.BlockNo) for r in pr.planning_blocks(cells).collect())
    assert [r for r in rows if r[0] == A] == [(A, 4, "RTAA1", 1), (A, 35, "RTBB2", 2), (A, 64, "RTAA1", 3),
                                             (A, 93, "RTCC3", 4)]


def test_sku_map(cells):
    rows = {r.RawSKUCode: (r.FinSKUCode, r.ProductDescription) for r in pr.planning_sku_map(cells).collect()}
    assert rows == {"RTAA1": ("FTAA1", "Alpha - 10lb 20ct No1"), "RTBB2": ("RTBB2", "Beta stuff"),
                    "RTCC3": ("FTCC3", "Gamma (big) No2")}


def test_positions_and_rejects(cells):
    parsed = pr.planning_positions(cells)
    rows = {(r.report_file, r.StartRow, r.SnapshotDate): r for r in parsed.rows.collect()}
    assert {k[0] for k in rows} == {A, D}
    first = rows[(A, 4, dt.date(2026, 3, 2))]
    assert (first.InventoryOnHand, first.TotalSupply, first.NetAvailable, first.Donations) == (10.0, 12.5, -3.0, 0.0)
    assert rows[(A, 4, dt.date(2026, 3, 3))].InventoryOnHand == 0.0
    assert rows[(A, 64, dt.date(2026, 3, 2))].GoodSalesShipping == 4.0
    assert rows[(A, 93, dt.date(2026, 3, 3))].NetAvailable == 1.0
    assert len(rows) == 4 * 2 + 1
    assert sorted(r.report_file for r in parsed.rejected.collect()) == [B, C]


def test_transfers(cells):
    rows = [(r.report_file, r.StartRow, r.OriginLocationCode, r.DestLocationCode, r.SKUCode, r.TransferQty)
            for r in pr.planning_transfers(cells).collect()]
    assert rows == [(A, 4, "MPL1", "MPL1", "RTAA1", -5.0)]


def test_merge_keeps_newest_report(cells):
    positions = pr.planning_positions(cells).rows
    merged = pr.merge_planning_snapshots(positions)
    mar3 = [r for r in merged.collect() if r.SKUCode == "RTAA1" and r.SnapshotDate == dt.date(2026, 3, 3)]
    assert {r.report_file for r in mar3} == {D}
    again = pr.merge_planning_snapshots(positions, merged)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))
