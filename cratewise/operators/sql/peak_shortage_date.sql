SELECT CAST(arg_min(DateKey, (-n, DateKey)) AS INTEGER) AS PeakShortageDateKey,
    CAST(coalesce(max(n), 0) AS BIGINT) AS ShortRows
FROM (SELECT DateKey, count(*) AS n FROM f_inventory WHERE NetAvailable < 0 GROUP BY DateKey)
