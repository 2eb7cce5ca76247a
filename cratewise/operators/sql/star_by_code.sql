-- The star schema expressed by business codes (continues the staged-report expressions).
prod_plan AS (
    SELECT RawSKUCode AS SKUCode, FinSKUCode, ProductDescription,
        CASE WHEN regexp_matches(ProductDescription, '^[^-]')
             THEN trim(regexp_extract(ProductDescription, '^([^-]+)', 1), {WS}) END AS Commodity,
        TRY_CAST(nullif(regexp_extract(ProductDescription, '(\d+(?:\.\d+)?)\s*lb', 1), '') AS DOUBLE) AS PackWeight,
        TRY_CAST(nullif(regexp_extract(ProductDescription, '(\d+)ct', 1), '') AS INTEGER) AS CountCt,
        nullif(regexp_extract(ProductDescription, '(No\d+)', 1), '') AS Grade,
        nullif(regexp_extract(RawSKUCode, '^RT([A-Z]+)', 1), '') AS ProductGroup,
        1 AS prio, report_file AS f, StartRow AS r
    FROM psku
),
ib_first AS (
    SELECT SKUCode, ProductDescription, Commodity, report_file, report_row FROM inbound
    QUALIFY row_number() OVER (PARTITION BY SKUCode ORDER BY report_file, report_row) = 1
),
prod_ib AS (
    SELECT SKUCode, SKUCode AS FinSKUCode, ProductDescription, Commodity, CAST(NULL AS DOUBLE) AS PackWeight,
        CAST(NULL AS INTEGER) AS CountCt, CAST(NULL AS VARCHAR) AS Grade,
        nullif(regexp_extract(SKUCode, '^RT([A-Z]+)', 1), '') AS ProductGroup,
        2 AS prio, report_file AS f, report_row AS r
    FROM ib_first WHERE SKUCode NOT IN (SELECT SKUCode FROM prod_plan)
),
sl_first AS (
    SELECT SKUCode, report_file, report_row FROM sales
    QUALIFY row_number() OVER (PARTITION BY SKUCode ORDER BY report_file, report_row) = 1
),
prod_sales AS (
    SELECT SKUCode, SKUCode AS FinSKUCode, CAST(NULL AS VARCHAR) AS ProductDescription,
        CAST(NULL AS VARCHAR) AS Commodity, CAST(NULL AS DOUBLE) AS PackWeight, CAST(NULL AS INTEGER) AS CountCt,
        CAST(NULL AS VARCHAR) AS Grade, CAST(NULL AS VARCHAR) AS ProductGroup, 3 AS prio, report_file AS f,
        report_row AS r
    FROM sl_first
    WHERE SKUCode NOT IN (SELECT SKUCode FROM prod_plan) AND SKUCode NOT IN (SELECT SKUCode FROM prod_ib)
      AND SKUCode NOT IN (SELECT FinSKUCode FROM psku)
),
products AS (
    SELECT *, CAST(row_number() OVER (ORDER BY prio, f, r, SKUCode) AS BIGINT) AS SKUKey
    FROM (SELECT * FROM prod_plan UNION ALL SELECT * FROM prod_ib UNION ALL SELECT * FROM prod_sales)
),
aliases AS (
    SELECT s.FinSKUCode, arg_max(p.SKUCode, p.SKUKey) AS RawCode
    FROM psku s JOIN products p ON p.SKUCode = s.RawSKUCode GROUP BY s.FinSKUCode
),
loc_codes AS (
    SELECT LocationCode AS code FROM inbound
    UNION SELECT LocationCode FROM sales
    UNION SELECT ShipToCode FROM sales
    UNION SELECT LocationCode FROM pheader
    UNION SELECT unnest(['MPL1', 'MPL2_INV', 'MPL3', 'MPL6-B', 'MPL8', 'MPL9', 'MPLW', 'FOURSEASON', 'FRE-AB'])
),
locations AS (
    SELECT CAST(row_number() OVER (ORDER BY code) AS BIGINT) AS LocationKey, code AS LocationCode,
        CASE WHEN upper(code) LIKE 'MPL%' THEN 'MPL' WHEN upper(code) = 'DIRECT' THEN 'DC'
             WHEN regexp_matches(upper(code), '^[A-Z]{2,}\d') THEN 'Customer' ELSE 'Unknown' END AS LocationType,
        CAST(NULL AS VARCHAR) AS Region
    FROM loc_codes WHERE code IS NOT NULL
),
vendors AS (
    SELECT CAST(row_number() OVER (ORDER BY VendorCode) AS BIGINT) AS VendorKey, VendorCode, VendorName
    FROM (SELECT VendorCode, VendorName FROM inbound WHERE VendorCode IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY VendorCode ORDER BY report_file, report_row) = 1)
),
customers AS (
    SELECT CAST(row_number() OVER (ORDER BY ShipToCode) AS BIGINT) AS CustomerKey, ShipToCode,
        DimCustomerName, CustomerType
    FROM (SELECT ShipToCode, CustomerName AS DimCustomerName, SalesType AS CustomerType FROM sales
          WHERE ShipToCode IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY ShipToCode ORDER BY report_file, report_row) = 1)
),
f_inbound AS (
    SELECT i.report_file, i.report_row, CAST(strftime(i.DeliveryDate, '%Y%m%d') AS INTEGER) AS DeliveryDateKey,
        i.DeliveryDate, coalesce(a.RawCode, i.SKUCode) AS RSKU, p.SKUCode AS PSKU, p.Commodity AS PCommodity,
        l.LocationCode AS LCode, l.LocationType, v.VendorName AS VName, i.PONumber, i.ExpectedQty, i.ReceivedQty,
        coalesce(p.SKUKey, -1) AS SKUKey, coalesce(l.LocationKey, -1) AS LocationKey,
        coalesce(v.VendorKey, -1) AS VendorKey, i.ReceiptStatus, i.TimeReceived
    FROM inbound i
    LEFT JOIN aliases a ON a.FinSKUCode = i.SKUCode
    LEFT JOIN products p ON p.SKUCode = coalesce(a.RawCode, i.SKUCode)
    LEFT JOIN locations l ON l.LocationCode = i.LocationCode
    LEFT JOIN vendors v ON v.VendorCode = i.VendorCode
),
f_demand AS (
    SELECT s.report_file, s.report_row, CAST(strftime(s.ShipmentDate, '%Y%m%d') AS INTEGER) AS ShipDateKey,
        s.ShipmentDate, p.SKUCode AS PSKU, p.Commodity AS PCommodity, l.LocationCode AS LCode, l.LocationType,
        c.ShipToCode AS CShipTo, c.DimCustomerName, s.SalesOrderNumber, s.OriginalQty, s.OutstandingQty,
        s.UnitPrice, s.SalesType, coalesce(p.SKUKey, -1) AS SKUKey, coalesce(l.LocationKey, -1) AS LocationKey,
        coalesce(c.CustomerKey, -1) AS CustomerKey, p.ProductDescription AS PDescription,
        CAST(coalesce(strftime(s.ReadyDate, '%Y%m%d'), '0') AS INTEGER) AS ReadyDateKey, s.AllocatedFlag
    FROM sales s
    LEFT JOIN aliases a ON a.FinSKUCode = s.SKUCode
    LEFT JOIN products p ON p.SKUCode = coalesce(a.RawCode, s.SKUCode)
    LEFT JOIN locations l ON l.LocationCode = s.LocationCode
    LEFT JOIN customers c ON c.ShipToCode = s.ShipToCode
),
f_inventory AS (
    SELECT m.*, CAST(strftime(m.SnapshotDate, '%Y%m%d') AS INTEGER) AS DateKey, p.SKUCode AS PSKU,
        p.Commodity AS PCommodity, l.LocationCode AS LCode, l.LocationType,
        coalesce(p.SKUKey, -1) AS SKUKey, coalesce(l.LocationKey, -1) AS LocationKey
    FROM pmerged m
    LEFT JOIN products p ON p.SKUCode = m.SKUCode
    LEFT JOIN locations l ON l.LocationCode = m.LocationCode
),
snapshot AS (SELECT max(DateKey) AS SnapshotDate FROM f_inventory),
open_demand AS (
    SELECT * FROM f_demand
    WHERE SalesType = 'GOOD' AND OutstandingQty > 0 AND CShipTo IS NOT NULL AND LocationType = 'MPL'
),
latest_supply AS (
    SELECT i.LCode AS LocationCode, i.PCommodity AS Commodity, sum(i.TotalSupply) AS AvailableSupply
    FROM f_inventory i JOIN snapshot s ON i.DateKey = s.SnapshotDate
    WHERE i.LocationType = 'MPL' AND i.PCommodity IS NOT NULL
    GROUP BY ALL
),
alerts_raw AS (
    SELECT x.*, round_even(greatest(x.Demand - x.AvailableSupply, 0), 0) AS Short
    FROM (SELECT s.LocationCode, s.Commodity, s.AvailableSupply, d.Demand
          FROM latest_supply s
          JOIN (SELECT LCode AS LocationCode, PCommodity AS Commodity, sum(OutstandingQty) AS Demand
                FROM open_demand WHERE PCommodity IS NOT NULL GROUP BY ALL) d
          USING (LocationCode, Commodity)) x
),
alerts AS (
    SELECT LocationCode || '-' || replace(Commodity, ' ', '') AS AlertID, LocationCode, Commodity,
        AvailableSupply, Demand, Short,
        CASE WHEN Short >= 2000 OR Short / Demand >= 0.5 THEN 'Critical'
             WHEN Short >= 1000 OR Short / Demand >= 0.3 THEN 'High'
             WHEN Short >= 500 OR Short / Demand >= 0.15 THEN 'Medium' ELSE 'Low' END AS Severity
    FROM alerts_raw WHERE Short > 0
),
pending_daily AS (
    SELECT LCode AS LocationCode, PCommodity AS Commodity, DeliveryDate,
        sum(ExpectedQty - coalesce(ReceivedQty, 0)) AS Inbound,
        coalesce(array_to_string(list_sort(list_distinct(list(VName))), ', '), '') AS InboundVendors
    FROM f_inbound
    WHERE LocationType = 'MPL' AND PCommodity IS NOT NULL AND ExpectedQty - coalesce(ReceivedQty, 0) > 0
    GROUP BY ALL
),
demand_daily AS (
    SELECT LCode AS LocationCode, PCommodity AS Commodity, ShipmentDate AS ShipDate, sum(OutstandingQty) AS Demand
    FROM open_demand WHERE PCommodity IS NOT NULL GROUP BY ALL
),
safety AS (
    SELECT LocationCode, Commodity, avg(day_total) AS m
    FROM (SELECT LCode AS LocationCode, PCommodity AS Commodity, ShipDateKey, sum(OutstandingQty) AS day_total
          FROM f_demand
          WHERE SalesType = 'GOOD' AND OutstandingQty > 0 AND LocationType = 'MPL' AND PCommodity IS NOT NULL
          GROUP BY ALL)
    GROUP BY ALL
)
,
alert_lines AS (
    SELECT a.AlertID, o.LCode AS LocationCode, o.PCommodity AS Commodity, o.CustomerKey,
        o.DimCustomerName AS CustomerName, o.CShipTo AS ShipToCode, o.ShipmentDate AS ShipDate, o.SKUKey,
        o.PSKU AS SKUCode, o.PDescription AS ProductDescription, round_even(a.Short / a.Demand, 4) AS FlatCutRate,
        o.OutstandingQty, o.UnitPrice
    FROM open_demand o JOIN alerts a ON a.LocationCode = o.LCode AND a.Commodity = o.PCommodity
),
alert_customers AS (
    SELECT AlertID, LocationCode, Commodity, CustomerKey, CustomerName, ShipToCode, ShipDate, SKUKey, SKUCode,
        ProductDescription, FlatCutRate, CAST(round_even(sum(OutstandingQty), 0) AS BIGINT) AS OrderedQty,
        round_even(CAST(avg(CAST(UnitPrice AS DECIMAL(38, 6))) AS DOUBLE), 2) AS UnitPrice
    FROM alert_lines
    WHERE CustomerName IS NOT NULL AND ShipToCode IS NOT NULL AND SKUCode IS NOT NULL
      AND ProductDescription IS NOT NULL AND LocationCode IS NOT NULL AND Commodity IS NOT NULL
    GROUP BY ALL
),
alloc_tier AS (
    SELECT *, CASE WHEN UnitPrice >= 22 THEN 'Tier 1' WHEN UnitPrice >= 18 THEN 'Tier 2' ELSE 'Tier 3' END AS Tier
    FROM alert_customers
),
alloc_rate AS (
    SELECT *, round_even(CASE WHEN Tier = 'Tier 1' THEN 0.0 WHEN Tier = 'Tier 2' THEN least(FlatCutRate * 0.5, 1.0)
                              ELSE least(FlatCutRate * 2.0, 1.0) END, 4) AS CutRate
    FROM alloc_tier
),
alloc_cut AS (
    SELECT *, CAST(round_even(OrderedQty * CutRate, 0) AS BIGINT) AS SuggestedCut,
        CAST(round_even(OrderedQty * (1.0 - FlatCutRate), 0) AS BIGINT) AS FlatAlloc
    FROM alloc_rate
),
allocation AS (
    SELECT *, OrderedQty - SuggestedCut AS SuggestedAlloc,
        round_even((OrderedQty - SuggestedCut) / (CASE WHEN OrderedQty = 0 THEN 1 ELSE OrderedQty END) * 100, 1)
            AS FillPct,
        round_even((OrderedQty - SuggestedCut) * UnitPrice, 2) AS TierRevenue,
        round_even(FlatAlloc * UnitPrice, 2) AS FlatRevenue,
        round_even(round_even((OrderedQty - SuggestedCut) * UnitPrice, 2) - round_even(FlatAlloc * UnitPrice, 2), 2)
            AS RevenueSaved,
        min(Tier) OVER (PARTITION BY AlertID, CustomerKey) AS HighestTier
    FROM alloc_cut
),
master AS (
    SELECT DateKey, SKUKey, LocationKey,
        coalesce(i.InventoryOnHand, 0.0) AS InventoryOnHand, coalesce(b.ie, 0.0) AS Inbound_ExpectedQty,
        coalesce(b.ir, 0.0) AS Inbound_ReceivedQty, coalesce(i.TransfersInReceived, 0.0) AS TransfersInReceived,
        coalesce(i.TotalSupply, 0.0) AS TotalSupply, coalesce(i.GoodSalesShipping, 0.0) AS GoodSalesShipping,
        coalesce(d.dor, 0.0) AS Demand_OriginalQty, coalesce(d.dout, 0.0) AS Demand_OutstandingQty,
        coalesce(i.Donations, 0.0) AS Donations, coalesce(i.TransferShippingOut, 0.0) AS TransferShippingOut,
        coalesce(i.NetAvailable, 0.0) AS NetAvailable
    FROM (SELECT DateKey, SKUKey, LocationKey, sum(InventoryOnHand) AS InventoryOnHand,
              sum(TransfersInReceived) AS TransfersInReceived, sum(TotalSupply) AS TotalSupply,
              sum(GoodSalesShipping) AS GoodSalesShipping, sum(Donations) AS Donations,
              sum(TransferShippingOut) AS TransferShippingOut, sum(NetAvailable) AS NetAvailable
          FROM f_inventory GROUP BY ALL) i
    FULL JOIN (SELECT DeliveryDateKey AS DateKey, SKUKey, LocationKey, sum(ExpectedQty) AS ie, sum(ReceivedQty) AS ir
               FROM f_inbound GROUP BY ALL) b USING (DateKey, SKUKey, LocationKey)
    FULL JOIN (SELECT ShipDateKey AS DateKey, SKUKey, LocationKey, sum(OriginalQty) AS dor,
                   sum(OutstandingQty) AS dout
               FROM f_demand GROUP BY ALL) d USING (DateKey, SKUKey, LocationKey)
),
master_view AS (
    SELECT CAST(strptime(CAST(m.DateKey AS VARCHAR), '%Y%m%d') AS DATE) AS Date, m.SKUKey, m.LocationKey,
        p.SKUCode, p.Commodity, l.LocationCode, l.LocationType, m.InventoryOnHand, m.Inbound_ExpectedQty,
        m.Inbound_ReceivedQty, m.TransfersInReceived, m.TotalSupply, m.GoodSalesShipping, m.Demand_OriginalQty,
        m.Demand_OutstandingQty, m.Donations, m.TransferShippingOut, m.NetAvailable,
        m.InventoryOnHand + m.Inbound_ReceivedQty + m.TransfersInReceived - m.GoodSalesShipping
            - m.TransferShippingOut - m.Donations AS Net_Position
    FROM master m
    LEFT JOIN products p ON p.SKUKey = m.SKUKey
    LEFT JOIN locations l ON l.LocationKey = m.LocationKey
),
worst_sku AS (
    SELECT arg_min(SKUKey, (s, SKUKey)) AS SKUKey
    FROM (SELECT SKUKey, sum(NetAvailable) AS s FROM f_inventory GROUP BY SKUKey)
),
worst AS (
    SELECT w.SKUKey, arg_min(t.LocationKey, (t.s, t.LocationKey)) AS LocationKey
    FROM worst_sku w
    JOIN (SELECT SKUKey, LocationKey, sum(NetAvailable) AS s FROM f_inventory GROUP BY ALL) t USING (SKUKey)
    GROUP BY w.SKUKey
),
missing AS (
    SELECT PONumber, VName AS VendorName, LCode AS LocationCode, DeliveryDate,
        CAST(round_even(sum(ExpectedQty), 0) AS BIGINT) AS ExpectedQty
    FROM f_inbound
    WHERE LocationType = 'MPL' AND ExpectedQty - coalesce(ReceivedQty, 0) > 0
      AND DeliveryDateKey <= (SELECT SnapshotDate FROM snapshot) AND PONumber IS NOT NULL AND VName IS NOT NULL
    GROUP BY ALL
),
risk AS (
    SELECT * FROM (
        SELECT f.PONumber, d.SalesOrderNumber, f.VName AS VendorName, f.DeliveryDateKey, f.PCommodity AS Commodity,
            f.LCode AS LocationCode, f.PSKU AS SKUCode, f.ExpectedQty - coalesce(f.ReceivedQty, 0) AS Shortage,
            g.NetAvailable, d.DimCustomerName AS CustomerName, d.ShipDateKey, d.OutstandingQty, d.UnitPrice
        FROM f_inbound f
        JOIN (SELECT SKUKey, LocationKey, min(NetAvailable) AS NetAvailable FROM f_inventory
              WHERE NetAvailable < 0 GROUP BY ALL) g USING (SKUKey, LocationKey)
        JOIN (SELECT * FROM f_demand WHERE OutstandingQty > 0) d USING (SKUKey, LocationKey)
        WHERE f.ExpectedQty - coalesce(f.ReceivedQty, 0) >= 100 AND d.ShipDateKey >= f.DeliveryDateKey
    )
    QUALIFY row_number() OVER (PARTITION BY PONumber, SalesOrderNumber
        ORDER BY DeliveryDateKey, SKUCode NULLS LAST, ShipDateKey, NetAvailable, Shortage DESC NULLS LAST,
            OutstandingQty DESC NULLS LAST, UnitPrice NULLS FIRST, CustomerName NULLS FIRST,
            VendorName NULLS FIRST, LocationCode NULLS FIRST) = 1
)
