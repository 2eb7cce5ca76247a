SELECT scenario_id, customer_name, priority_tier, original_order_qty, cut AS Suggested_Cut_Qty,
    original_order_qty - cut AS Final_Allocated_Qty, Unit_Price, flat_qty AS Flat_Allocated_Qty,
    round_even((original_order_qty - cut - flat_qty) * Unit_Price, 2) AS Revenue_Saved,
    CASE WHEN original_order_qty <> 0
         THEN round_even((original_order_qty - cut) / original_order_qty * 100, 1) ELSE 0.0 END AS Fill_Rate_Pct,
    Total_Supply, Total_Demand, Total_Demand - Total_Supply AS Shortage_Cases
FROM (
    SELECT o.scenario_id, o.customer_name, o.priority_tier, o.original_order_qty, p.unit_price AS Unit_Price,
        CAST(round_even(o.original_order_qty * coalesce(p.cut_rate, 0.0), 0) AS BIGINT) AS cut,
        CAST(round_even(o.original_order_qty * (1.0 - CASE WHEN t.d <> 0 THEN (t.d - t.s) / t.d ELSE 0.0 END), 0)
             AS BIGINT) AS flat_qty,
        CAST(t.s AS BIGINT) AS Total_Supply, CAST(t.d AS BIGINT) AS Total_Demand
    FROM scenario_orders o
    LEFT JOIN cut_policies p ON p.policy_id = o.policy_id AND p.priority_tier = o.priority_tier
    JOIN (SELECT scenario_id, CAST(sum(original_order_qty) AS DOUBLE) AS d, CAST(max(total_supply) AS DOUBLE) AS s
          FROM scenario_orders GROUP BY scenario_id) t USING (scenario_id)
)
