SELECT AlertID,
    CAST(round_even(CAST(sum(CAST(TierRevenue AS DECIMAL(38, 6))) AS DOUBLE), 0) AS BIGINT) AS TotalTierRevenue,
    CAST(round_even(CAST(sum(CAST(FlatRevenue AS DECIMAL(38, 6))) AS DOUBLE), 0) AS BIGINT) AS TotalFlatRevenue,
    CAST(round_even(CAST(sum(CAST(RevenueSaved AS DECIMAL(38, 6))) AS DOUBLE), 0) AS BIGINT) AS TotalRevenueSaved
FROM allocation GROUP BY AlertID
