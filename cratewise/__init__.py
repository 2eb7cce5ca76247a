"""cratewise: supply-planning analytics for fresh produce, expressed as Spark DataFrame jobs.

Site reports (inbound purchase orders, sales orders and planning workbooks) are staged,
turned into a star schema and then into planning tables: safety stock, customer tiers,
missing purchase orders, shortage alerts, tiered allocations, inventory projections and
suggested purchases, plus the dashboard and review queries built on top of them.

Every operator is a function from DataFrames to a DataFrame; nothing is collected to the
driver, so the same code runs on a laptop and on a cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
