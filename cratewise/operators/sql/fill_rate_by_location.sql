SELECT LocationCode, LocationType, coalesce(rc, 0) / e * 100 AS FillRate
FROM (SELECT LCode AS LocationCode, LocationType, sum(ReceivedQty) AS rc, sum(ExpectedQty) AS e
      FROM f_inbound WHERE LCode IS NOT NULL GROUP BY ALL)
WHERE e IS NOT NULL AND e <> 0
