"""The alert history equals the alerts found by looking, day by day, only at the reports known by then."""

from __future__ import annotations

import os

import duckdb

from cratewise.operators.sql import statement
from cratewise.plans import queries

REPORTS = ["sales_lines", "inbound_lines", "planning_cells"]
DATE = r"regexp_extract(report_file, '/(\d{4}-\d{2}-\d{2})\.[^/.]*$', 1)"


def replayed(folder):
    """Alerts per report day from the reference statement over that day's reports, then followed up."""
    con = duckdb.connect()
    for name in REPORTS:
        con.execute(f"CREATE TABLE all_{name} AS SELECT *, {DATE} AS known FROM read_parquet('{folder}/{name}.parquet')")
    days = [d for d, in con.execute("SELECT DISTINCT known FROM all_planning_cells WHERE known <> '' ORDER BY 1").fetchall()]
    out, before = [], {}
    for day in days:
        for name in REPORTS:
            con.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * EXCLUDE (known) FROM all_{name} WHERE known <= '{day}'")
        now = {}
        for _, site, commodity, supply, demand, short, _, severity, _ in con.execute(statement("network_alerts")).fetchall():
            old = before.get((site, commodity))
            change = "New" if old is None else "Worse" if short > old[0] else "Better" if short < old[0] else "Same"
            now[site, commodity] = (short, old[1] if old else day)
            out.append((day, site, commodity, supply, demand, short, severity, change, now[site, commodity][1]))
        out += [(day, *k, None, None, None, None, "Closed", since) for k, (_, since) in before.items() if k not in now]
        before = now
    con.close()
    return sorted(out, key=str)


def equals_replay(spark, folder):
    want = replayed(folder)
    got = [(str(r[0]), *r[1:8], str(r[8])) for r in queries.alert_history(spark, folder).collect()]
    assert sorted(got, key=str) == want
    return {r[7] for r in want}


def test_history_equals_replayed_days(spark, data_root):
    assert equals_replay(spark, os.path.join(data_root, "odd")) >= {"New", "Worse", "Closed"}


def test_many_days_with_renamed_items(spark, data_root, tmp_path):
    """Reports spread over more days, items that change names and codes, and a report without a date: all made up."""
    con = duckdb.connect()
    # three days for one, and each site on its own day of the three, so that no two reports share a name
    date = "CAST(regexp_extract(report_file, '\\d{4}-\\d\\d-\\d\\d') AS DATE)"
    spread = (f"regexp_replace(report_file, '\\d{{4}}-\\d\\d-\\d\\d', CAST(CAST(DATE '2026-03-01' + 3 * CAST({date} - DATE '2026-03-01' AS INTEGER) "
              "+ CAST(hash(split_part(report_file, '/', 2)) % 3 AS INTEGER) AS DATE) AS VARCHAR))")
    for name in REPORTS:
        columns = f"* REPLACE ({spread} AS report_file)"
        if name == "planning_cells":
            columns = (f"* REPLACE ({spread} AS report_file, CASE WHEN col IN (4, 6) AND row > 3 AND hash(report_file, row) % 3 = 0 "
                       "THEN replace(replace(value, 'FT', 'FX'), '(', '(New ') ELSE value END AS value)")
        if name == "inbound_lines":
            columns = f"* REPLACE ({spread} AS report_file, CASE WHEN hash(report_file) % 4 = 0 THEN 'Other' ELSE commodity END AS commodity)"
        con.execute(f"COPY (SELECT {columns} FROM read_parquet('{data_root}/sf0.01/{name}.parquet')) TO '{tmp_path}/{name}.parquet'")
    con.close()
    assert equals_replay(spark, str(tmp_path)) >= {"New", "Worse", "Same", "Closed"}
