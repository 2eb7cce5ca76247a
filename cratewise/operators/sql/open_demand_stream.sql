SELECT LocationCode, Commodity, ShipmentDate, sum(OutstandingQty) AS Demand, count(*) AS Lines
FROM sales WHERE SalesType = 'GOOD' AND OutstandingQty > 0 AND Commodity IS NOT NULL
GROUP BY ALL
