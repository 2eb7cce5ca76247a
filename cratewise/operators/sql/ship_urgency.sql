SELECT AlertID, CustomerKey, ShipDate, SKUKey, CAST(ShipDate - DATE '2026-03-22' AS INTEGER) AS Days,
    CASE WHEN ShipDate - DATE '2026-03-22' = 0 THEN 'Ships today'
         WHEN ShipDate - DATE '2026-03-22' = 1 THEN 'Ships tomorrow'
         ELSE 'Ships in ' || CAST(ShipDate - DATE '2026-03-22' AS VARCHAR) || 'd' END AS Label,
    ShipDate - DATE '2026-03-22' <= 3 AS Near
FROM alert_customers
