SELECT PONumber, VendorName, LocationCode, LocationType, DeliveryDateKey, Lines, ExpectedQty, ReceivedQty,
    Shortage_Variance, Commodities,
    CASE WHEN ExpectedQty <> 0 THEN round_even(ReceivedQty / ExpectedQty * 100, 1) ELSE 0.0 END AS Fill_Rate_Pct,
    CASE WHEN Shortage_Variance >= 2000 THEN 'Critical' WHEN Shortage_Variance >= 1000 THEN 'High'
         WHEN Shortage_Variance >= 500 THEN 'Medium' ELSE 'Low' END AS Severity
FROM (
    SELECT PONumber, VName AS VendorName, LCode AS LocationCode, LocationType, DeliveryDateKey,
        count(PSKU) AS Lines, sum(ExpectedQty) AS ExpectedQty, sum(coalesce(ReceivedQty, 0)) AS ReceivedQty,
        sum(ExpectedQty - coalesce(ReceivedQty, 0)) AS Shortage_Variance,
        coalesce(array_to_string(list_sort(list_distinct(list(PCommodity))), ', '), '') AS Commodities
    FROM f_inbound
    WHERE ExpectedQty - coalesce(ReceivedQty, 0) >= 1
      AND DeliveryDateKey = (SELECT max(DeliveryDateKey) FROM f_inbound
                             WHERE ExpectedQty - coalesce(ReceivedQty, 0) >= 1)
      AND PONumber IS NOT NULL AND VName IS NOT NULL AND LCode IS NOT NULL AND LocationType IS NOT NULL
    GROUP BY ALL
)
