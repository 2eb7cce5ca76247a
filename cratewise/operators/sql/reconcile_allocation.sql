SELECT scenario_id, CAST(sum(Suggested_Cut_Qty) AS BIGINT) AS TotalCut,
    CAST(sum(Final_Allocated_Qty) AS BIGINT) AS TotalAllocated, max(Shortage_Cases) AS Shortage,
    sum(Suggested_Cut_Qty) >= max(Shortage_Cases) AS CutsCoverShortage,
    sum(Final_Allocated_Qty) <= max(Total_Supply) AS WithinSupply
FROM scenario_allocation GROUP BY scenario_id
