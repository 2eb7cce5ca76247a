"""Follow-up lists on small tables with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from cratewise.operators import follow_up as fu
from cratewise.operators.planning_report import MEASURES
from cratewise.operators.star import StarSchema

D = dt.date


@pytest.fixture(scope="module")
def make_star(spark):
    """A star schema of two items and three sites with the given inventory or demand rows."""
    def make(inventory=(), demand=()):
        rows = [(day, item, site, *[float(values.get(m, 0)) for m in MEASURES]) for day, item, site, values in inventory]
        parts = dict.fromkeys(StarSchema.TABLE_NAMES)
        parts |= {
            "dim_product": spark.createDataFrame([(1, "RT1", "LIME"), (2, "RT2", "LEMON"), (3, "RT3", None)],
                                                 "SKUKey long, SKUCode string, Commodity string"),
            "dim_location": spark.createDataFrame([(1, "MPL1", "MPL"), (2, "MPL2", "MPL"), (3, "MPL3", "MPL"),
                                                   (4, "DIRECT", "DC")],
                                                  "LocationKey long, LocationCode string, LocationType string"),
            "fact_inventory": spark.createDataFrame(rows, "DateKey int, SKUKey long, LocationKey long, "
                                                    + ", ".join(f"{m} double" for m in MEASURES)),
            "fact_demand": spark.createDataFrame(list(demand), "ShipDateKey int, SKUKey long, LocationKey long, "
                                                 "SalesType string, OriginalQty double"),
        }
        return StarSchema(**parts)
    return make


def test_vendor_scorecard_ranks_the_worst_fill_first(spark):
    monday, sunday = D(2026, 3, 2), D(2026, 3, 8)
    lines = [("f", 1, monday, "A", "Ann", 10.0, 5.0), ("f", 2, sunday, "A", "Other", 10.0, None),
             ("f", 3, monday, "B", "Bo", 40.0, 10.0), ("f", 4, monday, None, "?", None, 3.0),
             ("f", 5, D(2026, 3, 9), "A", "Ann", 8.0, 9.0)]
    got = fu.vendor_fill_scorecard(spark.createDataFrame(
        lines, "report_file string, report_row int, DeliveryDate date, VendorCode string, VendorName string, "
               "ExpectedQty double, ReceivedQty double"))
    assert sorted(map(tuple, got.collect()), key=lambda r: (r[0], r[-1])) == [
        (monday, "B", "Bo", 1, 0, 40.0, 10.0, 30.0, 25.0, 1),
        (monday, "A", "Ann", 2, 1, 20.0, 5.0, 15.0, 25.0, 2),
        (monday, None, None, 1, 0, 0.0, 3.0, -3.0, None, 3),
        (D(2026, 3, 9), "A", "Ann", 1, 0, 8.0, 9.0, -1.0, 112.5, 1)]


def test_spare_stock_goes_to_the_largest_shortage_first(make_star):
    net = [(1, 1, -50), (1, 2, 30), (1, 3, 10), (2, 1, 5), (2, 2, -5), (2, 3, -5), (-1, 1, -9), (1, 4, 99)]
    star = make_star([(20260322, item, site, {"NetAvailable": n}) for item, site, n in net])
    assert set(map(tuple, fu.transfer_plan(star).collect())) == {
        ("RT1", "MPL2", "MPL1", 30.0), ("RT1", "MPL3", "MPL1", 10.0), ("RT1", None, "MPL1", 10.0),
        ("RT2", "MPL1", "MPL2", 5.0), ("RT2", None, "MPL3", 5.0)}


def test_stock_runs_out_or_outlives_its_shelf_life(make_star):
    def days(item, site, first, rest, n=10):
        return [(20260322 + i, item, site, first if i == 0 else rest) for i in range(n)]
    star = make_star(days(1, 1, {"InventoryOnHand": 20, "GoodSalesShipping": 5}, {"Donations": 8, "InboundExpected": 1})
                     + days(1, 2, {"InventoryOnHand": 20}, {"TransferShippingOut": 2})
                     + days(2, 1, {"InventoryOnHand": 18}, {"TransferShippingOut": 2})
                     + days(2, 2, {"InventoryOnHand": 9}, {}, 3)
                     # after the snapshot only, and beyond the ten days
                     + [(20260323, 2, 3, {"InventoryOnHand": 1}), (20260401, 1, 2, {"GoodSalesShipping": 999})])
    assert set(map(tuple, fu.stock_risk(star).collect())) == {
        ("RT1", "MPL1", 20.0, 10, D(2026, 3, 25), 0.0, "Shortage"), ("RT1", "MPL2", 20.0, 10, None, 2.0, "Over-supply"),
        ("RT2", "MPL1", 18.0, 10, None, 0.0, "Balanced"), ("RT2", "MPL2", 9.0, 3, None, None, "Unknown")}


def test_donations_compare_by_day(make_star):
    star = make_star([(20260302, 1, 1, {"Donations": 6, "GoodSalesShipping": 2}), (20260303, 1, 1, {"Donations": 0}),
                      (20260309, 1, 1, {"Donations": 4}), (20260309, 3, 1, {"Donations": 4}), (20260309, 1, -1, {})])
    rows = sorted(map(tuple, fu.donation_trend(star).collect()), key=lambda r: r[2])
    assert rows == [("MPL1", "LIME", D(2026, 3, 2), 6.0, 2.0, 2, 3.0, 75.0, None, False),
                    ("MPL1", "LIME", D(2026, 3, 9), 4.0, 0.0, 1, 4.0, 100.0, 1.0, True)]


def test_rejected_share_beside_the_previous_report(spark):
    lines = spark.createDataFrame([("sales", "sales/MPL1/2026-03-02.xlsx", 4, 1), ("sales", "sales/MPL1/2026-03-04.xlsx", 2, 2),
                                   ("sales", "sales/MPL1/2026-02-30.xlsx", 1, 0), ("sales", "loose.xlsx", 1, 1)],
                                  "Report string, report_file string, Total long, Rejected long")
    assert set(map(tuple, fu.quarantine_trend(lines).collect())) == {
        ("sales", "MPL1", D(2026, 3, 2), 4, 1, 25.0, None), ("sales", "MPL1", D(2026, 3, 4), 2, 2, 100.0, 25.0),
        ("sales", None, None, 2, 1, 50.0, None)}


def test_forecast_ignores_later_orders(make_star):
    past = [(20260302 + i, 1, 1, "GOOD", 14.0 if i % 7 == 0 else 0.0) for i in range(21)]
    later = [(20260323, 1, 1, "GOOD", 999.0), (20260320, 1, 1, "DONATE", 999.0), (20260320, 1, 4, "GOOD", 999.0)]
    got = fu.demand_forecast(make_star(demand=past + later)).collect()
    assert len(got) == 14
    # two cases a day; only Mondays had orders, seven times the mean
    assert {r.Date: r.Forecast for r in got} == {D(2026, 3, 22) + dt.timedelta(i): 8.0 if i in (1, 8) else 1.0
                                                 for i in range(1, 15)}
