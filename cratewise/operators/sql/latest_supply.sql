SELECT LocationCode, Commodity, CAST((SELECT SnapshotDate FROM snapshot) AS INTEGER) AS SnapshotDate,
    AvailableSupply
FROM latest_supply
