SELECT d.CustomerKey, c.DimCustomerName AS CustomerName, c.ShipToCode, d.Commodity,
    round_even(d.rev / d.qty, 2) AS AvgUnitPrice,
    CASE WHEN round_even(d.rev / d.qty, 2) >= 22 THEN 'Tier 1' WHEN round_even(d.rev / d.qty, 2) >= 18 THEN 'Tier 2'
         ELSE 'Tier 3' END AS Tier,
    d.qty AS TotalOutstandingQty, round_even(d.rev, 2) AS TotalRevenuePotential
FROM (SELECT CustomerKey, PCommodity AS Commodity, sum(OutstandingQty) AS qty,
          CAST(sum(CAST(OutstandingQty * UnitPrice AS DECIMAL(38, 6))) AS DOUBLE) AS rev
      FROM f_demand
      WHERE SalesType = 'GOOD' AND OutstandingQty > 0 AND UnitPrice > 0 AND CustomerKey <> -1
        AND PCommodity IS NOT NULL
      GROUP BY ALL) d
LEFT JOIN customers c USING (CustomerKey)
