SELECT scenario_id, priority_tier, coalesce(sum(Final_Allocated_Qty * Unit_Price), 0.0) AS TieredRevenue,
    coalesce(sum(Flat_Allocated_Qty * Unit_Price), 0.0) AS FlatRevenue, coalesce(sum(Revenue_Saved), 0.0) AS NetSaved,
    coalesce(sum(Revenue_Saved) FILTER (WHERE Revenue_Saved > 0), 0.0) AS GrossSaved
FROM scenario_allocation GROUP BY GROUPING SETS ((scenario_id, priority_tier), (scenario_id))
HAVING grouping(priority_tier) = 1 OR priority_tier IS NOT NULL
