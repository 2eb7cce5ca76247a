"""What-if allocation scenarios: known savings, reconciliation, summaries and rankings."""

from __future__ import annotations

import pytest

from cratewise.operators import scenarios as sc

T1, T2, T3 = "Tier 1 - High Margin", "Tier 2 - Standard", "Tier 3 - Flexible"
# Two made-up scenarios: (scenario, policy, supply, tier, order quantities).
SCENARIOS = [
    (1, 1, 2000, {T1: [450, 500, 250], T2: [300, 250, 250], T3: [600, 700, 500, 571, 700]}),
    (2, 2, 6000, {T1: [900, 1000, 600], T2: [700, 600, 650, 550], T3: [600, 700, 500, 600, 600]}),
]
POLICIES = [(1, T1, 0.0, 24.0), (1, T2, 0.0, 20.0), (1, T3, 1.0, 17.0),
            (2, T1, 0.0, 24.0), (2, T2, 0.2, 20.0), (2, T3, 0.5, 16.0)]


@pytest.fixture(scope="module")
def allocation(spark):
    rows = []
    for sid, pid, supply, tiers in SCENARIOS:
        for tier, qtys in tiers.items():
            for i, q in enumerate(qtys):
                rows.append((sid, pid, "RTQA00001 - Alpha", supply, f"Store {tier[-3:]} {i}", tier, q))
    orders = spark.createDataFrame(rows, "scenario_id bigint, policy_id int, sku_label string, total_supply bigint, "
                                         "customer_name string, priority_tier string, original_order_qty bigint")
    policies = spark.createDataFrame(POLICIES, "policy_id int, priority_tier string, cut_rate double, "
                                               "unit_price double")
    return sc.scenario_allocation(orders, policies)


def test_savings(allocation):
    impact = {(r.scenario_id, r.priority_tier): r for r in sc.revenue_impact(allocation).collect()}
    assert round(impact[(1, None)].GrossSaved) == 27128
    assert round(impact[(1, None)].NetSaved) == 6541
    assert round(impact[(2, None)].GrossSaved) == 17500
    assert round(impact[(2, None)].NetSaved) == 5500


def test_rounding_ties_and_totals(allocation):
    rows = allocation.filter("scenario_id = 2").collect()
    flats = {r.original_order_qty: r.Flat_Allocated_Qty for r in rows}
    assert flats[650] == 488 and flats[550] == 412
    assert all(r.Total_Demand == 8000 and r.Shortage_Cases == 2000 for r in rows)
    assert all(r.Suggested_Cut_Qty + r.Final_Allocated_Qty == r.original_order_qty for r in rows)


def test_reconcile(allocation):
    audit = {r.scenario_id: r for r in sc.reconcile_allocation(allocation).collect()}
    assert audit[1].TotalCut == 3071 and audit[1].CutsCoverShortage and audit[1].WithinSupply
    assert audit[2].Shortage == 2000


def test_tier_summary(allocation):
    rows = {(r.scenario_id, r.priority_tier): r for r in sc.tier_summary(allocation).collect()}
    assert rows[(1, T3)].Cut == 3071 and rows[(1, T3)].CutShare == 1.0 and rows[(1, T3)].EffectiveCutPct == 100.0
    assert rows[(1, T1)].Cut == 0 and rows[(1, T1)].Customers == 3
    shares = sum(r.CutShare for (s, _), r in rows.items() if s == 2)
    assert abs(shares - 1.0) < 1e-9


def test_customer_impact_ranks(allocation):
    rows = sc.customer_impact(allocation).collect()
    for sid in (1, 2):
        mine = [r for r in rows if r.scenario_id == sid]
        for col in ("RankBySaved", "RankByTierSize", "RankByTierFill"):
            assert sorted(getattr(r, col) for r in mine) == list(range(1, len(mine) + 1))
        best = min(mine, key=lambda r: r.RankBySaved)
        assert best.Impact == "gain"
    by_size = sorted((r for r in rows if r.scenario_id == 1), key=lambda r: r.RankByTierSize)
    assert by_size[0].original_order_qty == 500
