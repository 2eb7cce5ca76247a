"""Streams over made-up report rows and override logs: late and repeated events, restarts."""

from __future__ import annotations

import datetime as dt
import os

from cratewise.streaming import overrides as ovs
from cratewise.streaming import reports as rps
from cratewise.streaming.runner import stream_table

T = dt.datetime(2026, 3, 10, 8, 0)


def write_part(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_override_state_survives_late_repeats_and_restart(spark, tmp_path):
    log = str(tmp_path / "log")
    schema = ovs.OVERRIDE_SCHEMA
    line = ("MPL1-Alpha", "STOR00001", "RTAA1", dt.date(2026, 3, 12))

    def edit(i, minutes, qty):
        return (i, *line, qty, T + dt.timedelta(minutes=minutes), "planner01")

    write_part(spark, log, "p1", [edit(1, 0, 10.0), edit(2, 5, 20.0)], schema)
    write_part(spark, log, "p2", [edit(3, 1, 30.0), edit(2, 5, 20.0)], schema)      # late edit, repeated id
    state_dir, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    state = ovs.override_state_stream(stream_table(spark, log, schema), state_dir, ckpt).collect()
    assert len(state) == 1
    assert (state[0].final_qty, state[0].override_id, state[0].Edits) == (20.0, 2, 3)
    write_part(spark, log, "p3", [edit(4, 9, None), edit(3, 1, 30.0)], schema)
    state = ovs.override_state_stream(stream_table(spark, log, schema), state_dir, ckpt).collect()
    assert (state[0].final_qty, state[0].override_id, state[0].Edits) == (None, 4, 4)


def test_receipt_and_demand_streams_take_newest_report(spark, tmp_path):
    inbound = str(tmp_path / "inbound")
    schema = rps.raw_schema("inbound_lines")
    cols = [c.split(" ")[0] for c in schema.split(", ")]

    def row(file, n, **kw):
        base = {"report_file": file, "report_row": n, "delivery_date": "2026-03-05", "location": "MPL1",
                "po_number": "PO1", "item_no": "RTAA1", "expected_qty": "100"}
        base.update(kw)
        return tuple(base.get(c) for c in cols)

    write_part(spark, inbound, "p1", [row("inbound/MPL1/2026-03-05.xlsm", 5),
                                      row("inbound/MPL1/2026-03-05.xlsm", 6, item_no=None)], schema)
    write_part(spark, inbound, "p2", [row("inbound/MPL1/2026-03-06.xlsm", 5, received_quantity="60"),
                                      row("inbound/MPL1/2026-03-06.xlsm", 5, received_quantity="60")], schema)
    state = rps.inbound_receipt_stream(stream_table(spark, inbound, schema), str(tmp_path / "s"),
                                       str(tmp_path / "q"), str(tmp_path / "c"))
    rows = rps.receipt_state(state).collect()
    assert [(r.ExpectedQty, r.ReceivedQty, r.Shortage) for r in rows] == [(100.0, 60.0, 40.0)]
    quarantined = spark.read.parquet(str(tmp_path / "q")).collect()
    assert [r.reason for r in quarantined] == ["missing item"]

    sales = str(tmp_path / "sales")
    schema = rps.raw_schema("sales_lines")
    cols = [c.split(" ")[0] for c in schema.split(", ")]

    def sale(file, n, qty, kind="GOOD"):
        base = {"report_file": file, "report_row": n, "shipment_date": "2026-03-07", "shipping_location": "MPL1",
                "source_id": "SO1", "item_no": "FTAA1", "description_2": "Alpha", "customer_sales_type": kind,
                "outstanding_quantity": qty}
        return tuple(base.get(c) for c in cols)

    write_part(spark, sales, "p1", [sale("sales/MPL1/2026-03-05.xlsx", 2, "50")], schema)
    write_part(spark, sales, "p2", [sale("sales/MPL1/2026-03-06.xlsx", 2, "30")], schema)
    state = rps.open_demand_stream(stream_table(spark, sales, schema), str(tmp_path / "ds"),
                                   str(tmp_path / "dq"), str(tmp_path / "dc"))
    rows = rps.demand_state(state).collect()
    assert [(r.Commodity, r.Demand, r.Lines) for r in rows] == [("Alpha", 30.0, 1)]


def test_many_small_files_leave_other_keys_alone(spark, tmp_path):
    log, schema = str(tmp_path / "log"), ovs.OVERRIDE_SCHEMA
    edit = lambda i, alert, qty: (i, alert, "STOR00001", "RTAA1", dt.date(2026, 3, 12), qty, T + dt.timedelta(minutes=i), "planner01")
    write_part(spark, log, "p0", [edit(i, f"MPL1-{i}", 1.0) for i in range(200)], schema)
    places = (str(tmp_path / "state"), str(tmp_path / "ckpt"))
    ovs.override_state_stream(stream_table(spark, log, schema, 1), *places)
    for i in range(4):
        write_part(spark, log, f"p{i + 1}", [edit(1000 + i, "MPL1-7", 10.0 + i)], schema)
    state = {r.alert_id: (r.final_qty, r.Edits) for r in ovs.override_state_stream(stream_table(spark, log, schema, 1), *places).collect()}
    assert state == {f"MPL1-{i}": (1.0, 1) for i in range(200)} | {"MPL1-7": (13.0, 5)}
    written = [len([b for b in os.listdir(f"{places[0]}/rows/Epoch={e}") if b.startswith("Bucket=")]) for e in range(1, 6)]
    assert written[0] > 50 and written[1:] == [1, 1, 1, 1]
