SELECT LocationCode, Commodity, round_even(m, 1) AS AvgDailyDemand, 1.5 AS LeadTimeDays,
    CAST(greatest(ceil(m * 1.5 / 50.0) * 50, 50) AS BIGINT) AS SafetyStock
FROM safety
