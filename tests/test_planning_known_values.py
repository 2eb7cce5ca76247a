"""Planning tables on the four-site example reproduce the known results."""

from __future__ import annotations

import pytest

from cratewise.operators import planning as pl
from demo_star import demo_star


@pytest.fixture(scope="module")
def star(spark):
    return demo_star(spark)


def by(rows, key):
    return {r[key]: r for r in rows}


def test_network_alerts(star):
    alerts = by(pl.network_alerts(star).collect(), "LocationCode")
    expected = {
        "MPL1": (400, 1710, 1310, 0.7661, "Critical"),
        "MPL2": (800, 3400, 2600, 0.7647, "Critical"),
        "MPL3": (1200, 1800, 600, 0.3333, "High"),
        "MPL4": (700, 900, 200, 0.2222, "Medium"),
    }
    assert set(alerts) == set(expected)
    for site, (supply, demand, shortage, rate, severity) in expected.items():
        a = alerts[site]
        assert (a.AvailableSupply, a.TotalDemand, a.Shortage, a.FlatCutRate, a.Severity) == (
            supply, demand, shortage, rate, severity)
        assert a.SnapshotDate == 20260322
    assert alerts["MPL1"].AlertID == "MPL1-Alpha"


def test_safety_stock(star):
    rows = by(pl.safety_stock(star).collect(), "LocationCode")
    assert {k: (r.AvgDailyDemand, r.SafetyStock) for k, r in rows.items()} == {
        "MPL1": (570.0, 900), "MPL2": (1133.3, 1700), "MPL3": (600.0, 900), "MPL4": (300.0, 450)}
    assert all(r.LeadTimeDays == 1.5 for r in rows.values())


def test_missing_pos(star):
    rows = pl.missing_pos(star).collect()
    per_site = {}
    for r in rows:
        per_site.setdefault(r.LocationCode, []).append((r.ShortageQty, r.Severity))
    assert sorted(per_site["MPL1"]) == [(240, "Low"), (360, "Low"), (480, "Low")]
    assert sorted(per_site["MPL2"]) == [(600, "Medium"), (800, "Medium")]
    assert per_site["MPL3"] == [(300, "Low")]
    assert "MPL4" not in per_site
    assert all(r.FillRatePct == 0.0 and r.Commodities for r in rows)


def test_tier_allocation_and_revenue(star):
    allocation = pl.tier_allocation(pl.alert_customers(star)).collect()
    cuts = {(r.LocationCode, r.CustomerKey, r.SKUKey): (r.SuggestedCut, r.CutRate) for r in allocation}
    assert cuts[("MPL1", 3, 3)] == (360, 1.0)
    assert cuts[("MPL1", 3, 2)] == (270, 1.0)
    assert cuts[("MPL2", 5, 8)] == (367, 0.3824)
    assert cuts[("MPL2", 5, 9)][0] == 184
    assert cuts[("MPL3", 8, 11)] == (60, 0.1666)
    assert cuts[("MPL3", 9, 11)] == (320, 0.6666)
    assert cuts[("MPL4", 3, 4)] == (120, 0.4444)
    assert cuts[("MPL4", 10, 2)] == (10, 0.1111)
    for r in allocation:
        assert r.SuggestedCut + r.SuggestedAlloc == r.OrderedQty
    tiers = {(r.LocationCode, r.CustomerKey): r.HighestTier for r in allocation}
    assert tiers[("MPL4", 10)] == "Tier 1"
    revenue = by(pl.alert_revenue(pl.tier_allocation(pl.alert_customers(star))).collect(), "AlertID")
    assert (revenue["MPL1-Alpha"].TotalTierRevenue, revenue["MPL1-Alpha"].TotalFlatRevenue,
            revenue["MPL1-Alpha"].TotalRevenueSaved) == (31248, 9746, 21502)
    assert (revenue["MPL2-Beta"].TotalTierRevenue, revenue["MPL2-Beta"].TotalFlatRevenue,
            revenue["MPL2-Beta"].TotalRevenueSaved) == (40992, 15720, 25271)
    assert (revenue["MPL3-Gamma"].TotalTierRevenue, revenue["MPL3-Gamma"].TotalRevenueSaved) == (32000, 6080)
    assert (revenue["MPL4-Alpha"].TotalTierRevenue, revenue["MPL4-Alpha"].TotalRevenueSaved) == (14278, 414)


def test_customer_tiers(star):
    rows = by(pl.customer_tiers(star).collect(), "CustomerKey")
    prices = [23.4, 40.0, 16.7, 24.1, 19.0, 16.0, 27.67, 19.2, 15.5, 21.5, 25.0]
    assert [rows[k].AvgUnitPrice for k in range(1, 12)] == prices
    assert rows[10].Tier == "Tier 2"


def test_suggested_po(star):
    rows = pl.suggested_po(star).collect()
    assert len(rows) == 56
    plan = {}
    for r in sorted(rows, key=lambda r: (r.AlertID, r.Date)):
        plan.setdefault(r.LocationCode, []).append(r)
    expected_close = {"MPL1": [-320, -680, -80, -710, -310], "MPL2": [-200, 300, -1140, -440, -1400],
                      "MPL3": [1200, 480, 280, -200, 150], "MPL4": [250, 550, 280, 530, 350]}
    expected_po = {"MPL1": [1250, 1600, 1000, 1650, 1250], "MPL2": [1900, 1400, 2850, 2150, 3100],
                   "MPL3": [0, 450, 650, 1100, 750], "MPL4": [200, 0, 200, 0, 100]}
    for site, days in plan.items():
        assert [d.EndInventory for d in days[:5]] == expected_close[site]
        assert [d.SuggestedPOQty for d in days[:5]] == expected_po[site]
        assert all(d.EndInventory == days[4].EndInventory for d in days[5:])
        for prev, cur in zip(days, days[1:]):
            assert cur.OpeningInventory == prev.EndInventory
        assert all(d.SuggestedPOQty % 50 == 0 for d in days)
