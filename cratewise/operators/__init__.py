"""DataFrame operators: staging, planning-report parsing, star schema, planning tables,
dashboard queries, analyses, scenarios, review screens and packing."""
