SELECT Date, sum(TotalSupply) AS TotalSupply, sum(Demand_OriginalQty) AS Demand_OriginalQty,
    sum(Net_Position) AS Net_Position
FROM master_view GROUP BY Date
