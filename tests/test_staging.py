"""Staging of made-up inbound and sales report rows."""

from __future__ import annotations

import datetime as dt

from cratewise.operators.staging import clean_inbound_report, clean_sales_report, stage_sales_rows
from cratewise.sources.tables import RAW_TABLES


def raw(spark, name, rows):
    cols = RAW_TABLES[name]
    full = [{c: r.get(c) for c in cols} for r in rows]
    schema = ", ".join(f"{c} {'int' if c == 'report_row' else 'string'}" for c in cols)
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in full], schema)


def test_inbound_versions_copies_and_quarantine(spark):
    base = {"location": "MPL1", "po_number": "PO1", "vendor_code": "V1", "vendor": "Vendor One",
            "item_no": "RTAA1", "expected_qty": "100", "delivery_date": "2026-03-05"}
    rows = [
        {**base, "report_file": "inbound/MPL1/2026-03-05.xlsm", "report_row": 5},
        {**base, "report_file": "inbound/MPL1/2026-03-05.xlsm", "report_row": 5},       # an exact copy
        {**base, "report_file": "inbound/MPL1/2026-03-06.xlsm", "report_row": 7, "received_quantity": "80.0",
         "delivery_date": "3/5/2026", "time_received": "2026-03-05 10:00:00"},
        {**base, "report_file": "inbound/MPL1/2026-03-05.xlsm", "report_row": 6, "item_no": "  "},
        {**base, "report_file": "inbound/MPL1/2026-03-05.xlsm", "report_row": 8, "delivery_date": "TBD"},
        {**base, "report_file": "inbound/MPL1/2026-03-05.xlsm", "report_row": 9, "delivery_date": None,
         "item_no": "RTBB2"},
        {**base, "report_file": "inbound/MPL1/2026-03-05.xlsm", "report_row": 10, "item_no": "RTBB2",
         "expected_qty": "n/a", "vendor": " vendor one\t"},
    ]
    staged = clean_inbound_report(raw(spark, "inbound_lines", rows))
    clean = {(r.report_file, r.report_row): r for r in staged.clean.collect()}
    assert set(clean) == {("inbound/MPL1/2026-03-06.xlsm", 7), ("inbound/MPL1/2026-03-05.xlsm", 10)}
    newest = clean[("inbound/MPL1/2026-03-06.xlsm", 7)]
    assert (newest.DeliveryDate, newest.ReceivedQty, newest.ExpectedQty) == (dt.date(2026, 3, 5), 80.0, 100.0)
    assert newest.TimeReceived == dt.datetime(2026, 3, 5, 10, 0)
    other = clean[("inbound/MPL1/2026-03-05.xlsm", 10)]
    assert other.ExpectedQty is None and other.VendorName == "vendor one"
    reasons = {r.report_row: r.reason for r in staged.quarantine.collect()}
    assert reasons == {6: "missing item", 8: "unparseable date", 9: "missing date"}


def test_sales_flag_and_types(spark):
    base = {"shipping_location": "MPL1", "source_id": "SO1", "item_no": "FTAA1", "shipment_date": "2026-03-07",
            "destination_name": "Store  ", "dest_ship_to_code": "STOR00001", "outstanding_quantity": "40",
            "unit_price": "22.5"}
    rows = [
        {**base, "report_file": "sales/MPL1/2026-03-05.xlsx", "report_row": 2, "not_fully_allocated": "\tno "},
        {**base, "report_file": "sales/MPL1/2026-03-05.xlsx", "report_row": 3, "source_id": "SO2",
         "not_fully_allocated": "Yes", "customer_sales_type": "GOOD "},
        {**base, "report_file": "sales/MPL1/2026-03-05.xlsx", "report_row": 4, "source_id": "SO3",
         "not_fully_allocated": None, "customer_sales_type": "Good", "ready_date": "junk"},
        {**base, "report_file": "sales/MPL1/2026-03-04.xlsx", "report_row": 2, "outstanding_quantity": "60"},
    ]
    clean = {r.SalesOrderNumber: r for r in clean_sales_report(raw(spark, "sales_lines", rows)).clean.collect()}
    assert set(clean) == {"SO1", "SO2", "SO3"}
    assert clean["SO1"].AllocatedFlag is True and clean["SO1"].OutstandingQty == 40.0
    assert clean["SO2"].AllocatedFlag is False and clean["SO2"].SalesType == "GOOD"
    assert clean["SO3"].AllocatedFlag is False and clean["SO3"].SalesType == "Good"
    assert clean["SO3"].ReadyDate is None and clean["SO1"].CustomerName == "Store"


def test_each_cell_is_stripped_once(spark):
    plan = stage_sales_rows(raw(spark, "sales_lines", [{}])).clean._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.count("trim(") <= len(RAW_TABLES["sales_lines"]) - 2


def test_newest_lines_need_one_shuffle(spark):
    clean = clean_sales_report(raw(spark, "sales_lines", [{}])).clean
    plan = clean._jdf.queryExecution().sparkPlan().toString() + clean._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
    assert clean._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_newest_report_keeps_all_its_rows_of_a_line_without_copies(spark):
    line = {"shipping_location": "MPL1", "item_no": "FTAA1", "shipment_date": "2026-03-07"}  # no order number
    rows = [{**line, "report_file": f"sales/MPL1/2026-03-0{day}.xlsx", "report_row": row}
            for day, row in [(5, 2), (6, 3), (6, 3), (6, 4), (5, 9)]]
    rows[1]["source_id"] = rows[2]["source_id"] = " "
    clean = clean_sales_report(raw(spark, "sales_lines", rows)).clean.collect()
    assert sorted((r.report_file[-6:-5], r.report_row) for r in clean) == [("6", 3), ("6", 4)]
