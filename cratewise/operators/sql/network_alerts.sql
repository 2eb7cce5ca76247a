SELECT AlertID, LocationCode, Commodity, CAST(round_even(AvailableSupply, 0) AS BIGINT) AS AvailableSupply,
    CAST(round_even(Demand, 0) AS BIGINT) AS TotalDemand, CAST(Short AS BIGINT) AS Shortage,
    round_even(Short / Demand, 4) AS FlatCutRate, Severity,
    CAST((SELECT SnapshotDate FROM snapshot) AS INTEGER) AS SnapshotDate
FROM alerts
