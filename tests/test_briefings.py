"""Briefings and risk totals against the single queries, run site by site."""

from __future__ import annotations

from pyspark.sql import functions as F

from cratewise.operators import briefings, dashboard, review
from cratewise.operators.risk import risk_totals
from cratewise.operators.star import StarSchema
from cratewise.plans import queries
from cratewise.plans.pipeline import star_for


def test_briefings_equal_the_queries_of_each_site(spark, small_dir):
    star = star_for(spark, small_dir)
    found = {r.LocationCode: r for r in briefings.site_briefings(star).collect()}
    stocked = (star.dim_location.filter("LocationType = 'MPL'").join(star.fact_inventory, "LocationKey", "left_semi"))
    assert set(found) == {r.LocationCode for r in stocked.collect()} and found
    cards = {r.AlertID: r for r in queries.alert_overview(spark, small_dir).collect()}
    protected = {r.AlertID: r.Protected for r in queries.alert_drilldown(spark, small_dir).select("AlertID", "Protected").distinct().collect()}
    alerts = queries.network_alerts(spark, small_dir).collect()
    for site, row in list(found.items())[:2]:
        k = dashboard.dashboard_kpis(star, location_code=site).first()
        assert row[1:8] == (k.as_of_date, k.total_supply, k.total_demand, k.net_position, k.shortage_count,
                            k.peak_shortage_date, k.inbound_fill_rate_pct)
        short = sorted(dashboard.inbound_exceptions(star, location_code=site).collect(),
                       key=lambda r: (-r.Shortage_Variance, r.PONumber, r.VendorName))
        assert (row.Exceptions, row.MissingCases) == (len(short), sum(r.Shortage_Variance for r in short))
        assert [tuple(r) for r in row.TopExceptions] == [(r.PONumber, r.VendorName, r.Shortage_Variance, r.Severity) for r in short[:5]]
        own = sorted((r for r in alerts if r.LocationCode == site), key=lambda r: (-r.Shortage, r.Commodity))
        assert [tuple(r) for r in row.Alerts] == [(r.Commodity, r.Shortage, r.Severity, cards[r.AlertID].Customers,
                                                   protected.get(r.AlertID, 0)) for r in own]
        trace = dashboard.risk_trace(star, location_code=site)
        assert row[12:] == tuple(review.risk_summary(trace).first())


def test_risk_totals_of_orders_that_share_items(spark):
    """Orders of several items, sites, dates, vendors and customers, made up for the test."""
    rows = lambda data, schema: spark.createDataFrame(data, schema)
    inbound = rows([("P1", 1, 1, 1, 20260310, 500.0, None), ("P1", 2, 1, 2, 20260309, 500.0, 100.0), ("P1", 1, 1, 3, 20260310, 700.0, 0.0),
                    ("P1", 1, 2, 1, 20260308, 300.0, 0.0), ("P2", 2, 1, 2, 20260312, 200.0, 0.0), ("P2", 3, 1, None, 20260301, 900.0, 0.0),
                    (None, 1, 1, 1, 20260305, 400.0, 0.0), (None, 2, 1, 1, 20260305, 400.0, 0.0), ("P3", 1, 1, 4, 20260401, 400.0, 0.0)],
                   "PONumber string, SKUKey long, LocationKey long, VendorKey long, DeliveryDateKey int, ExpectedQty double, ReceivedQty double")
    demand = rows([("S1", 1, 1, 1, 20260310, 10.0, 3.0), ("S1", 1, 1, 1, 20260311, 20.0, 3.5), ("S1", 2, 1, 2, 20260311, 30.0, 2.0),
                   ("S2", 2, 1, 1, 20260312, 5.0, None), ("S2", 1, 2, 3, 20260312, 7.0, 9.0), ("S2", 3, 1, 4, 20260312, 1.0, 1.0),
                   (None, 1, 1, 5, 20260306, 2.0, 8.0), (None, 2, 1, None, 20260306, 3.0, 8.0), ("S4", 1, 1, 6, 20260301, 9.0, 9.0)],
                  "SalesOrderNumber string, SKUKey long, LocationKey long, CustomerKey long, ShipDateKey int, OutstandingQty double, UnitPrice double")
    stock = rows([(s, place, 20260301, -5.0) for s in (1, 2) for place in (1, 2)] + [(3, 1, 20260301, 5.0)],
                 "SKUKey long, LocationKey long, DateKey int, NetAvailable double")
    names = lambda key, name, n: spark.range(1, n).select(F.col("id").alias(key), F.concat(F.lit(name), "id").alias(name))
    tables = dict(fact_inbound=inbound, fact_demand=demand, fact_inventory=stock, dim_vendor=names("VendorKey", "VendorName", 5),
                  dim_customer=names("CustomerKey", "CustomerName", 7), dim_location=names("LocationKey", "LocationCode", 3),
                  dim_product=names("SKUKey", "SKUCode", 4).withColumn("Commodity", F.lit("Pears")))
    star = StarSchema(**{f: tables.get(f) for f in StarSchema.__dataclass_fields__})
    want = review.risk_summary(dashboard.risk_trace(star)).first()
    assert want.RevenueAtRisk > 0
    assert risk_totals(star).first() == want == risk_totals(star, approximate=True).first()
    for r in risk_totals(star, by_site=True).collect():
        assert r[1:] == tuple(review.risk_summary(dashboard.risk_trace(star, location_code=f"LocationCode{r.LocationKey}")).first())
    assert tuple(risk_totals(star, min_shortage=10_000).first()) == (0.0, 0, 0)
