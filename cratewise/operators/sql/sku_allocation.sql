SELECT SKUKey, LocationKey, CustomerName,
    CASE WHEN UnitPrice >= 22 THEN 'Tier 1 - High Margin' WHEN UnitPrice >= 18 THEN 'Tier 2 - Standard'
         ELSE 'Tier 3 - Flexible' END AS Priority_Tier,
    UnitPrice, ShipDateKey, OutstandingQty, Cut_Rate,
    CAST(round_even(OutstandingQty * Cut_Rate, 0) AS BIGINT) AS Suggested_Cut,
    CAST(trunc(OutstandingQty - round_even(OutstandingQty * Cut_Rate, 0)) AS BIGINT) AS Allocated_Qty,
    round_even(CAST(trunc(OutstandingQty - round_even(OutstandingQty * Cut_Rate, 0)) AS BIGINT)
               / OutstandingQty * 100, 1) AS Fill_Rate_Pct
FROM (
    SELECT r.*, round_even(CASE WHEN r.UnitPrice >= 22 THEN 0.0
                                WHEN r.UnitPrice >= 18 THEN least(r.flat * 0.5, 1.0)
                                ELSE least(r.flat * 2.0, 1.0) END, 4) AS Cut_Rate
    FROM (
        SELECT g.*, CASE WHEN t.D > 0 THEN greatest(t.D - greatest(coalesce(s.net, 0), 0), 0) / t.D ELSE 0 END AS flat
        FROM (SELECT d.SKUKey, d.LocationKey, d.DimCustomerName AS CustomerName, d.UnitPrice, d.ShipDateKey,
                  sum(d.OutstandingQty) AS OutstandingQty
              FROM f_demand d JOIN worst w USING (SKUKey, LocationKey)
              WHERE d.OutstandingQty > 0 AND d.DimCustomerName IS NOT NULL
              GROUP BY ALL) g
        JOIN (SELECT SKUKey, LocationKey, sum(OutstandingQty) AS D
              FROM f_demand d JOIN worst w USING (SKUKey, LocationKey)
              WHERE d.OutstandingQty > 0 AND d.DimCustomerName IS NOT NULL
              GROUP BY ALL) t USING (SKUKey, LocationKey)
        LEFT JOIN (SELECT i.SKUKey, i.LocationKey, sum(i.NetAvailable) AS net
                   FROM f_inventory i JOIN worst w USING (SKUKey, LocationKey)
                   WHERE i.DateKey = (SELECT max(DateKey) FROM f_inventory x WHERE x.SKUKey = w.SKUKey)
                   GROUP BY ALL) s USING (SKUKey, LocationKey)
    ) r
)
