SELECT PONumber, SKUCode, LocationCode, DeliveryDate, sum(ExpectedQty) AS ExpectedQty,
    sum(ReceivedQty) AS ReceivedQty, sum(ExpectedQty) - coalesce(sum(ReceivedQty), 0) AS Shortage
FROM inbound GROUP BY ALL
