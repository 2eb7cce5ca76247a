SELECT coalesce(CAST(sum(CAST(round_even(OutstandingQty * UnitPrice, 2) AS DECIMAL(38, 6))) AS DOUBLE), 0.0)
        AS RevenueAtRisk,
    count(DISTINCT VendorName) + max(CASE WHEN VendorName IS NULL THEN 1 ELSE 0 END) AS Vendors,
    count(DISTINCT CustomerName) + max(CASE WHEN CustomerName IS NULL THEN 1 ELSE 0 END) AS Customers
FROM risk
