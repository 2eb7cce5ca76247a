SELECT t.scenario_id, t.priority_tier, t.Customers, t.Ordered, t.Cut, t.Allocated, t.RevenueSaved,
    CASE WHEN t.Ordered <> 0 THEN round_even(t.Cut / t.Ordered * 100, 1) ELSE 0.0 END AS EffectiveCutPct,
    CASE WHEN a.total_cut <> 0 THEN t.Cut / a.total_cut ELSE 0.0 END AS CutShare
FROM (SELECT scenario_id, priority_tier, count(*) AS Customers, CAST(sum(original_order_qty) AS BIGINT) AS Ordered,
          CAST(sum(Suggested_Cut_Qty) AS BIGINT) AS Cut, CAST(sum(Final_Allocated_Qty) AS BIGINT) AS Allocated,
          sum(Revenue_Saved) AS RevenueSaved
      FROM scenario_allocation GROUP BY ALL) t
JOIN (SELECT scenario_id, sum(Suggested_Cut_Qty) AS total_cut FROM scenario_allocation GROUP BY 1) a
    USING (scenario_id)
