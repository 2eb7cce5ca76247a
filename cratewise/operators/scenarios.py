"""What-if allocation scenarios: fixed cut rates and prices per tier against a flat cut.

Scenario totals are aggregates joined back to the orders (not windows), so a scenario
holding a large share of the orders is combined map-side and never needs one task.
Per-scenario rankings use a range-partitioned row number for the same reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratewise.functions.aggregates import exact_sum
from cratewise.functions.rounding import round_half_even as rn
from cratewise.functions.rules import tier_rank
from cratewise.operators.keys import rank_within

ALLOCATION_COLUMNS = ["scenario_id", "customer_name", "priority_tier", "original_order_qty",
                      "Suggested_Cut_Qty", "Final_Allocated_Qty", "Unit_Price", "Flat_Allocated_Qty",
                      "Revenue_Saved", "Fill_Rate_Pct", "Total_Supply", "Total_Demand", "Shortage_Cases"]


def scenario_allocation(orders: DataFrame, policies: DataFrame) -> DataFrame:
    """Each scenario's orders allocated by the policy's cut rate per tier, against a flat cut."""
    # The policy table is a fixed set of tiers per policy and does not grow with the data.
    policy = F.broadcast(policies.select("policy_id", "priority_tier", F.col("cut_rate").alias("_rate"),
                                         F.col("unit_price").alias("Unit_Price")))
    totals = orders.groupBy("scenario_id").agg(
        F.sum("original_order_qty").alias("_demand"), F.max("total_supply").alias("_supply"))
    rows = (orders.drop("total_supply").join(policy, ["policy_id", "priority_tier"], "left")
            .join(totals, "scenario_id"))
    qty = F.col("original_order_qty")
    d = F.col("_demand")
    s = F.col("_supply")
    flat = F.when(d != 0, (d - s) / d).otherwise(F.lit(0.0))
    cut = rn(qty * F.coalesce(F.col("_rate"), F.lit(0.0))).cast("bigint")
    final = qty - cut
    flat_qty = rn(qty * (F.lit(1.0) - flat)).cast("bigint")
    return rows.select(
        "scenario_id", "customer_name", "priority_tier", "original_order_qty",
        cut.alias("Suggested_Cut_Qty"), final.alias("Final_Allocated_Qty"), "Unit_Price",
        flat_qty.alias("Flat_Allocated_Qty"),
        rn((final - flat_qty) * F.col("Unit_Price"), 2).alias("Revenue_Saved"),
        F.when(qty != 0, rn(final / qty * 100, 1)).otherwise(F.lit(0.0)).alias("Fill_Rate_Pct"),
        s.cast("bigint").alias("Total_Supply"), d.cast("bigint").alias("Total_Demand"),
        (d - s).cast("bigint").alias("Shortage_Cases"))


def reconcile_allocation(allocation: DataFrame) -> DataFrame:
    """Per scenario: do the cuts cover the shortage, and do allocations fit the supply?"""
    agg = allocation.groupBy("scenario_id").agg(
        F.sum("Suggested_Cut_Qty").cast("bigint").alias("TotalCut"),
        F.sum("Final_Allocated_Qty").cast("bigint").alias("TotalAllocated"),
        F.max("Shortage_Cases").alias("Shortage"), F.max("Total_Supply").alias("_s"))
    return agg.select("scenario_id", "TotalCut", "TotalAllocated", "Shortage",
                      (F.col("TotalCut") >= F.col("Shortage")).alias("CutsCoverShortage"),
                      (F.col("TotalAllocated") <= F.col("_s")).alias("WithinSupply"))


def tier_summary(allocation: DataFrame) -> DataFrame:
    """Per scenario and tier: orders, cuts, allocations, revenue saved and share of all cuts."""
    per_tier = allocation.groupBy("scenario_id", "priority_tier").agg(
        F.count(F.lit(1)).alias("Customers"), F.sum("original_order_qty").alias("Ordered"),
        F.sum("Suggested_Cut_Qty").alias("Cut"), F.sum("Final_Allocated_Qty").alias("Allocated"),
        exact_sum("Revenue_Saved").alias("RevenueSaved"))
    scenario_cut = per_tier.groupBy("scenario_id").agg(F.sum("Cut").alias("_all"))
    return per_tier.join(scenario_cut, "scenario_id").select(
        "scenario_id", "priority_tier", F.col("Customers").cast("bigint"), F.col("Ordered").cast("bigint"),
        F.col("Cut").cast("bigint"), F.col("Allocated").cast("bigint"), "RevenueSaved",
        F.when(F.col("Ordered") != 0, rn(F.col("Cut") / F.col("Ordered") * 100, 1)).otherwise(F.lit(0.0))
        .alias("EffectiveCutPct"),
        F.when(F.col("_all") != 0, F.col("Cut") / F.col("_all")).otherwise(F.lit(0.0)).alias("CutShare"))


def revenue_impact(allocation: DataFrame) -> DataFrame:
    """Tiered against flat revenue per scenario and tier, and per scenario (tier null).

    Orders without a tier count in the scenario's total only; an order without a price adds 0.
    """
    price = F.col("Unit_Price")
    saved = F.col("Revenue_Saved")
    total = lambda amount: F.coalesce(exact_sum(amount), F.lit(0.0))
    return allocation.rollup("scenario_id", "priority_tier").agg(
        total(F.col("Final_Allocated_Qty") * price).alias("TieredRevenue"),
        total(F.col("Flat_Allocated_Qty") * price).alias("FlatRevenue"),
        total(saved).alias("NetSaved"),
        F.coalesce(exact_sum(F.when(saved > 0, saved)), F.lit(0.0)).alias("GrossSaved"),
        F.grouping("priority_tier").alias("_total"),
    ).filter(F.col("scenario_id").isNotNull() & ((F.col("_total") == 1) | F.col("priority_tier").isNotNull())).drop("_total")


def customer_impact(allocation: DataFrame) -> DataFrame:
    """Gain, level or loss per scenario order, with three per-scenario rankings."""
    saved = F.col("Revenue_Saved")
    base = allocation.select(
        "scenario_id", "customer_name", "original_order_qty", "Revenue_Saved", "Fill_Rate_Pct",
        tier_rank("priority_tier").alias("_tier"),
        F.when(saved > 0, F.lit("gain")).when(saved < 0, F.lit("loss")).otherwise(F.lit("level"))
        .alias("Impact"))
    ties = [F.col("customer_name").asc(), F.col("original_order_qty").asc()]
    ranked = rank_within(base, "RankBySaved", [F.col("Revenue_Saved").desc_nulls_last(), *ties],
                         ["scenario_id"])
    ranked = rank_within(ranked, "RankByTierSize",
                         [F.col("_tier").asc_nulls_last(), F.col("original_order_qty").desc(), *ties],
                         ["scenario_id"])
    ranked = rank_within(ranked, "RankByTierFill",
                         [F.col("_tier").asc_nulls_last(), F.col("Fill_Rate_Pct").asc_nulls_last(), *ties],
                         ["scenario_id"])
    return ranked.select("scenario_id", "customer_name", "original_order_qty", "Impact",
                         F.col("RankBySaved").cast("int"), F.col("RankByTierSize").cast("int"),
                         F.col("RankByTierFill").cast("int"))
