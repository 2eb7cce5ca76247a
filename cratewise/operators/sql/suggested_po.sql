SELECT AlertID, LocationCode, Commodity, Date,
    CAST(round_even(open_stock, 0) AS BIGINT) AS OpeningInventory, CAST(round_even(inb, 0) AS BIGINT) AS Inbound,
    InboundVendors, CAST(round_even(dem, 0) AS BIGINT) AS Demand, CAST(round_even(end_stock, 0) AS BIGINT)
        AS EndInventory,
    CAST(ss AS BIGINT) AS SafetyStock, CAST(round_even(end_stock - ss, 0) AS BIGINT) AS Buffer,
    CAST(CASE WHEN end_stock - ss < 0 THEN ceil((ss - end_stock) / 50.0) * 50 ELSE 0 END AS BIGINT) AS SuggestedPOQty
FROM (
    SELECT g.*,
        g.AvailableSupply + sum(g.inb - g.dem) OVER (PARTITION BY g.AlertID ORDER BY g.Date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS end_stock,
        g.AvailableSupply + coalesce(sum(g.inb - g.dem) OVER (PARTITION BY g.AlertID ORDER BY g.Date
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS open_stock
    FROM (
        SELECT a.AlertID, a.LocationCode, a.Commodity, a.AvailableSupply, d.Date,
            coalesce(p.Inbound, 0) AS inb, coalesce(p.InboundVendors, '') AS InboundVendors,
            coalesce(o.Demand, 0) AS dem,
            coalesce(greatest(ceil(s.m * 1.5 / 50.0) * 50, 50), 0) AS ss
        FROM alerts a
        CROSS JOIN (SELECT CAST(strptime(CAST(SnapshotDate AS VARCHAR), '%Y%m%d') AS DATE) + CAST(k AS INTEGER) AS Date
                    FROM snapshot, range(1, 15) t(k)) d
        LEFT JOIN pending_daily p ON p.LocationCode = a.LocationCode AND p.Commodity = a.Commodity
            AND p.DeliveryDate = d.Date
        LEFT JOIN demand_daily o ON o.LocationCode = a.LocationCode AND o.Commodity = a.Commodity
            AND o.ShipDate = d.Date
        LEFT JOIN safety s ON s.LocationCode = a.LocationCode AND s.Commodity = a.Commodity
    ) g
)
