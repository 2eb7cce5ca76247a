SELECT CAST(DateKey AS INTEGER) AS DateKey, CAST(strptime(CAST(DateKey AS VARCHAR), '%Y%m%d') AS DATE) AS Date,
    strftime(strptime(CAST(DateKey AS VARCHAR), '%Y%m%d'), '%b %d') AS Label,
    coalesce(TotalSupply, 0.0) AS TotalSupply, coalesce(NetAvailable, 0.0) AS NetAvailable,
    coalesce(TotalDemand, 0.0) AS TotalDemand,
    CASE WHEN coalesce(NetAvailable, 0.0) < 0 THEN 1 ELSE 0 END AS ShortageFlag
FROM (SELECT DateKey, sum(TotalSupply) AS TotalSupply, sum(NetAvailable) AS NetAvailable
      FROM f_inventory GROUP BY DateKey) i
FULL JOIN (SELECT ShipDateKey AS DateKey, sum(OutstandingQty) AS TotalDemand FROM f_demand GROUP BY 1) d
    USING (DateKey)
