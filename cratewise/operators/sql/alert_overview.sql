SELECT a.AlertID,
    CAST(CASE WHEN round_even(a.Demand, 0) > 0
              THEN least(floor(round_even(a.AvailableSupply, 0) / round_even(a.Demand, 0) * 100 + 0.5), 100)
              ELSE 0 END AS BIGINT) AS CoveragePct,
    CAST(a.Short AS BIGINT) AS Gap,
    coalesce((SELECT count(DISTINCT CustomerKey) FROM alert_customers c WHERE c.AlertID = a.AlertID), 0) AS Customers,
    coalesce((SELECT count(*) FROM missing m WHERE m.LocationCode = a.LocationCode), 0) AS MissingPOs,
    CAST(coalesce((SELECT sum(ExpectedQty) FROM missing m WHERE m.LocationCode = a.LocationCode), 0) AS BIGINT)
        AS MissingExpected
FROM alerts a
