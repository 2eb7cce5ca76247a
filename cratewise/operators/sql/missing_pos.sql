SELECT PONumber, VendorName, LocationCode, DeliveryDate,
    CAST(round_even(e, 0) AS BIGINT) AS ExpectedQty, CAST(round_even(rc, 0) AS BIGINT) AS ReceivedQty,
    CAST(round_even(sh, 0) AS BIGINT) AS ShortageQty, Commodities,
    CASE WHEN e <> 0 THEN round_even(rc / e * 100, 1) ELSE 0.0 END AS FillRatePct,
    CASE WHEN sh >= 2000 THEN 'Critical' WHEN sh >= 1000 THEN 'High' WHEN sh >= 500 THEN 'Medium' ELSE 'Low' END
        AS Severity
FROM (
    SELECT PONumber, VName AS VendorName, LCode AS LocationCode, DeliveryDate, sum(ExpectedQty) AS e,
        sum(coalesce(ReceivedQty, 0)) AS rc, sum(ExpectedQty - coalesce(ReceivedQty, 0)) AS sh,
        coalesce(array_to_string(list_sort(list_distinct(list(PCommodity))), ', '), '') AS Commodities
    FROM f_inbound
    WHERE LocationType = 'MPL' AND ExpectedQty - coalesce(ReceivedQty, 0) > 0
      AND DeliveryDateKey <= (SELECT SnapshotDate FROM snapshot) AND PONumber IS NOT NULL AND VName IS NOT NULL
    GROUP BY ALL
)
