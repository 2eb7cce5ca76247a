"""Reference SQL (DuckDB dialect) stating what the key-free queries return.

Each ``<query>.sql`` file is the final ``SELECT`` of one query. ``staged_reports.sql`` and
``star_by_code.sql`` hold the shared common table expressions: staged report rows, the
parsed planning workbooks and the star schema expressed by business codes (surrogate key
numbers are left out because any dense numbering is valid). ``statements()`` assembles
complete statements over the raw tables registered as views under their table names.
These statements exist to test the Spark jobs; they are not used to compute results.
"""

from __future__ import annotations

import os

from cratewise.functions.text import WHITESPACE

_HERE = os.path.dirname(os.path.abspath(__file__))
# Plain decimal text, optionally signed and with an exponent.
_NUMBER = r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'"

# Queries over the staged reports only, over the star schema by code, over the overnight
# exceptions, over the scenario allocation, and over the raw override log.
STAGED_QUERIES = ["clean_inbound_report", "clean_sales_report", "planning_report_header", "planning_blocks",
                  "planning_sku_map", "planning_positions", "planning_transfers", "merge_planning_snapshots",
                  "star_dim_date", "inbound_receipt_stream", "open_demand_stream"]
STAR_QUERIES = ["star_dim_location", "latest_supply", "network_alerts", "safety_stock", "missing_pos",
                "pending_inbound_daily", "open_demand_daily", "suggested_po", "inbound_exceptions",
                "supply_demand_trend", "resolve_snapshot", "peak_shortage_date",
                "dashboard_kpis", "star_dim_product", "star_dim_vendor",
                "star_dim_customer", "star_fact_inbound", "star_fact_demand", "star_fact_inventory",
                "star_fact_transfers", "orphan_key_report", "open_demand", "customer_tiers", "alert_customers",
                "tier_allocation", "alert_revenue", "risk_trace", "risk_summary",
                 "filter_options", "worst_position",
                "sku_allocation", "alert_overview", "alert_drilldown", "ship_urgency"]
OVERNIGHT_QUERIES = []
SCENARIO_QUERIES = ["scenario_allocation", "reconcile_allocation", "tier_summary", "revenue_impact"]
LOG_QUERIES = ["override_state_stream"]


def _read(name: str) -> str:
    with open(os.path.join(_HERE, name + ".sql"), encoding="utf-8") as fh:
        text = fh.read()
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    whitespace = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"
    return body.replace("{WS}", whitespace).replace("{NUM}", _NUMBER).strip()


def statement(name: str) -> str:
    """The complete DuckDB statement of one query."""
    final = _read(name)
    if name in STAGED_QUERIES:
        return f"WITH RECURSIVE {_read('staged_reports')}\n{final}"
    if name in STAR_QUERIES:
        return f"WITH RECURSIVE {_read('staged_reports')},\n{_read('star_by_code')}\n{final}"
    if name in OVERNIGHT_QUERIES:
        return (f"WITH RECURSIVE {_read('staged_reports')},\n{_read('star_by_code')},\n"
                f"overnight AS ({_read('overnight_exceptions')})\n{final}")
    if name in SCENARIO_QUERIES:
        if name == "scenario_allocation":
            return final
        return f"WITH scenario_allocation AS ({_read('scenario_allocation')})\n{final}"
    return final


def statements() -> dict[str, str]:
    """Every reference statement by query name."""
    names = STAGED_QUERIES + STAR_QUERIES + OVERNIGHT_QUERIES + SCENARIO_QUERIES + LOG_QUERIES
    return {n: statement(n) for n in names}
