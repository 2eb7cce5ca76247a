SELECT l.AlertID, l.CustomerKey, l.ShipDate, l.SKUKey, l.Cut, l.OrderedQty - l.Cut AS Alloc,
    CAST(sum(l.OrderedQty) OVER (PARTITION BY l.AlertID, l.CustomerKey) AS BIGINT) AS CustomerDemand,
    CAST(sum(l.OrderedQty - l.Cut) OVER (PARTITION BY l.AlertID, l.CustomerKey) AS BIGINT) AS CustomerAlloc,
    min(l.Tier) OVER (PARTITION BY l.AlertID, l.CustomerKey) AS BestTier, l.Shortage, l.FlatRate,
    CAST(floor(coalesce(r.flat_rev, 0) + 0.5) AS BIGINT) AS FlatRevenue,
    CAST(floor(coalesce(r.tier_rev, 0) + 0.5) AS BIGINT) AS TierRevenue,
    CAST(floor(coalesce(r.tier_rev, 0) - coalesce(r.flat_rev, 0) + 0.5) AS BIGINT) AS Protected
FROM (
    SELECT c.*, x.Shortage, x.FlatRate,
        CAST(floor(c.OrderedQty * CASE WHEN c.Tier = 'Tier 1' THEN 0.0
                                       WHEN c.Tier = 'Tier 2' THEN least(x.FlatRate * 0.5, 1.0)
                                       ELSE least(x.FlatRate * 2.0, 1.0) END + 0.5) AS BIGINT) AS Cut
    FROM alloc_tier c
    JOIN (SELECT s.AlertID, greatest(s.d - round_even(a.AvailableSupply, 0), 0) AS Shortage,
              CASE WHEN s.d > 0 THEN greatest(s.d - round_even(a.AvailableSupply, 0), 0) / s.d ELSE 0.0 END AS FlatRate
          FROM (SELECT AlertID, sum(OrderedQty) AS d FROM alert_customers GROUP BY AlertID) s
          JOIN alerts a USING (AlertID)) x USING (AlertID)
) l
JOIN (
    SELECT c.AlertID,
        CAST(sum(CAST(floor(c.OrderedQty * (1.0 - x.FlatRate) + 0.5) * c.UnitPrice AS DECIMAL(38, 6))) AS DOUBLE) AS flat_rev,
        CAST(sum(CAST((c.OrderedQty - CAST(floor(c.OrderedQty * CASE WHEN c.Tier = 'Tier 1' THEN 0.0
                                       WHEN c.Tier = 'Tier 2' THEN least(x.FlatRate * 0.5, 1.0)
                                       ELSE least(x.FlatRate * 2.0, 1.0) END + 0.5) AS BIGINT)) * c.UnitPrice
                      AS DECIMAL(38, 6))) AS DOUBLE) AS tier_rev
    FROM alloc_tier c
    JOIN (SELECT s.AlertID,
              CASE WHEN s.d > 0 THEN greatest(s.d - round_even(a.AvailableSupply, 0), 0) / s.d ELSE 0.0 END AS FlatRate
          FROM (SELECT AlertID, sum(OrderedQty) AS d FROM alert_customers GROUP BY AlertID) s
          JOIN alerts a USING (AlertID)) x USING (AlertID)
    GROUP BY c.AlertID
) r USING (AlertID)
