-- Staged report tables and parsed planning workbooks, as a list of common table expressions.
-- {WS} stands for the set of white-space characters stripped from cell text and {NUM} for
-- the decimal-number pattern; both are filled in when the statement is assembled.
ib_text AS (
    SELECT DISTINCT ON (report_file, report_row) report_file, report_row,
        nullif(trim(delivery_date, {WS}), '') AS delivery_date,
        nullif(trim(location, {WS}), '') AS LocationCode,
        nullif(trim(po_number, {WS}), '') AS PONumber,
        nullif(trim(vendor_code, {WS}), '') AS VendorCode,
        nullif(trim(vendor, {WS}), '') AS VendorName,
        nullif(trim(item_no, {WS}), '') AS SKUCode,
        nullif(trim(description, {WS}), '') AS ProductDescription,
        nullif(trim(commodity, {WS}), '') AS Commodity,
        nullif(trim(color, {WS}), '') AS Color,
        nullif(trim(expected_qty, {WS}), '') AS expected_qty,
        nullif(trim(status, {WS}), '') AS ReceiptStatus,
        nullif(trim(received_quantity, {WS}), '') AS received_quantity,
        nullif(trim(time_received, {WS}), '') AS time_received
    FROM inbound_lines
),
ib_typed AS (
    SELECT report_file, report_row,
        CASE WHEN regexp_full_match(delivery_date, '\d{4}-\d{1,2}-\d{1,2}')
                  THEN CAST(try_strptime(delivery_date, '%Y-%m-%d') AS DATE)
             WHEN regexp_full_match(delivery_date, '\d{1,2}/\d{1,2}/\d{4}')
                  THEN CAST(try_strptime(delivery_date, '%m/%d/%Y') AS DATE) END AS DeliveryDate,
        LocationCode, PONumber, VendorCode, VendorName, SKUCode, ProductDescription, Commodity, Color,
        CASE WHEN regexp_full_match(expected_qty, {NUM}) THEN TRY_CAST(expected_qty AS DOUBLE) END AS ExpectedQty,
        CASE WHEN regexp_full_match(received_quantity, {NUM}) THEN TRY_CAST(received_quantity AS DOUBLE) END
            AS ReceivedQty,
        ReceiptStatus,
        CASE WHEN regexp_full_match(time_received, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                  THEN try_strptime(time_received, '%Y-%m-%d %H:%M:%S') END AS TimeReceived
    FROM ib_text
),
inbound AS (
    SELECT * FROM ib_typed
    WHERE SKUCode IS NOT NULL AND DeliveryDate IS NOT NULL
    QUALIFY report_file = max(report_file) OVER (PARTITION BY PONumber, SKUCode, LocationCode, DeliveryDate)
),
sl_text AS (
    SELECT DISTINCT ON (report_file, report_row) report_file, report_row,
        nullif(trim(shipping_location, {WS}), '') AS LocationCode,
        nullif(trim(vendor_name, {WS}), '') AS VendorName,
        nullif(trim(shipment_date, {WS}), '') AS shipment_date,
        nullif(trim(ready_date, {WS}), '') AS ready_date,
        nullif(trim(customer_sales_type, {WS}), '') AS SalesType,
        nullif(trim(source_id, {WS}), '') AS SalesOrderNumber,
        nullif(trim(destination_name, {WS}), '') AS CustomerName,
        nullif(trim(dest_ship_to_code, {WS}), '') AS ShipToCode,
        nullif(trim(item_no, {WS}), '') AS SKUCode,
        nullif(trim(description, {WS}), '') AS ProductDescription,
        nullif(trim(description_2, {WS}), '') AS Commodity,
        nullif(trim(original_quantity, {WS}), '') AS original_quantity,
        nullif(trim(finished_quantity, {WS}), '') AS finished_quantity,
        nullif(trim(outstanding_quantity, {WS}), '') AS outstanding_quantity,
        nullif(trim(unit_price, {WS}), '') AS unit_price,
        nullif(trim(not_fully_allocated, {WS}), '') AS not_fully_allocated
    FROM sales_lines
),
sl_typed AS (
    SELECT report_file, report_row, LocationCode, VendorName,
        CASE WHEN regexp_full_match(shipment_date, '\d{4}-\d{1,2}-\d{1,2}')
                  THEN CAST(try_strptime(shipment_date, '%Y-%m-%d') AS DATE)
             WHEN regexp_full_match(shipment_date, '\d{1,2}/\d{1,2}/\d{4}')
                  THEN CAST(try_strptime(shipment_date, '%m/%d/%Y') AS DATE) END AS ShipmentDate,
        CASE WHEN regexp_full_match(ready_date, '\d{4}-\d{1,2}-\d{1,2}')
                  THEN CAST(try_strptime(ready_date, '%Y-%m-%d') AS DATE)
             WHEN regexp_full_match(ready_date, '\d{1,2}/\d{1,2}/\d{4}')
                  THEN CAST(try_strptime(ready_date, '%m/%d/%Y') AS DATE) END AS ReadyDate,
        SalesType, SalesOrderNumber, CustomerName, ShipToCode, SKUCode, ProductDescription, Commodity,
        CASE WHEN regexp_full_match(original_quantity, {NUM}) THEN TRY_CAST(original_quantity AS DOUBLE) END
            AS OriginalQty,
        CASE WHEN regexp_full_match(finished_quantity, {NUM}) THEN TRY_CAST(finished_quantity AS DOUBLE) END
            AS FinishedQty,
        CASE WHEN regexp_full_match(outstanding_quantity, {NUM}) THEN TRY_CAST(outstanding_quantity AS DOUBLE) END
            AS OutstandingQty,
        CASE WHEN regexp_full_match(unit_price, {NUM}) THEN TRY_CAST(unit_price AS DOUBLE) END AS UnitPrice,
        coalesce(upper(not_fully_allocated) = 'NO', false) AS AllocatedFlag
    FROM sl_text
),
sales AS (
    SELECT * FROM sl_typed
    WHERE SKUCode IS NOT NULL AND ShipmentDate IS NOT NULL
    QUALIFY report_file = max(report_file) OVER (PARTITION BY SalesOrderNumber, SKUCode, LocationCode, ShipmentDate)
),
rep AS (SELECT report_file, "row" AS r, col AS c, value AS v FROM planning_cells WHERE sheet = 'Report'),
pfiles AS (SELECT DISTINCT report_file FROM rep),
ploc AS (
    SELECT f.report_file,
        CASE WHEN x.v LIKE '%:%' THEN trim(regexp_extract(x.v, ':([^:]*)$', 1), {WS}) ELSE 'UNKNOWN' END
            AS LocationCode
    FROM pfiles f LEFT JOIN rep x ON x.report_file = f.report_file AND x.r = 1 AND x.c = 6
),
pdates AS (
    SELECT report_file, c AS DateCol,
        CAST(try_strptime(substr(trim(v, {WS}), 1, 10), '%Y-%m-%d') AS DATE) AS SnapshotDate
    FROM rep
    WHERE r = 2 AND c >= 7
      AND regexp_full_match(trim(v, {WS}), '\d{4}-\d{2}-\d{2}([ T]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?')
),
pheader AS (
    SELECT l.report_file, l.LocationCode, CAST(d.DateCol AS INTEGER) AS DateCol, d.SnapshotDate
    FROM ploc l JOIN pdates d USING (report_file) WHERE d.SnapshotDate IS NOT NULL
),
pn AS (SELECT report_file, max(r) + 1 AS n FROM rep GROUP BY report_file),
pcand AS (
    SELECT x.report_file, x.r, nullif(trim(x.v, {WS}), '') AS RawCode,
        row_number() OVER (PARTITION BY x.report_file ORDER BY x.r) AS rn
    FROM rep x JOIN pn USING (report_file)
    WHERE x.c = 3 AND x.r >= 4 AND nullif(trim(x.v, {WS}), '') IS NOT NULL AND x.r + 29 <= pn.n + 1
),
pscan(report_file, rn, r, nxt, st) AS (
    SELECT report_file, rn, r, r + 29, true FROM pcand WHERE rn = 1
    UNION ALL
    SELECT c.report_file, c.rn, c.r, CASE WHEN c.r >= s.nxt THEN c.r + 29 ELSE s.nxt END, c.r >= s.nxt
    FROM pscan s JOIN pcand c ON c.report_file = s.report_file AND c.rn = s.rn + 1
),
pblocks AS (
    SELECT s.report_file, CAST(s.r AS INTEGER) AS StartRow, c.RawCode,
        CAST(row_number() OVER (PARTITION BY s.report_file ORDER BY s.r) AS INTEGER) AS BlockNo
    FROM pscan s JOIN pcand c ON c.report_file = s.report_file AND c.rn = s.rn
    WHERE s.st
),
plabels AS (
    SELECT b.report_file, b.StartRow, b.RawCode AS RawSKUCode,
        coalesce(nullif(trim(f4.v, {WS}), ''), b.RawCode) AS FinSKUCode,
        CASE WHEN regexp_matches(f6.v, '\((.+)\)$') THEN regexp_extract(f6.v, '\((.+)\)$', 1) ELSE f6.v END
            AS ProductDescription
    FROM pblocks b
    LEFT JOIN rep f4 ON f4.report_file = b.report_file AND f4.r = b.StartRow AND f4.c = 4
    LEFT JOIN rep f6 ON f6.report_file = b.report_file AND f6.r = b.StartRow AND f6.c = 6
),
psku AS (
    SELECT * FROM plabels
    QUALIFY row_number() OVER (PARTITION BY RawSKUCode ORDER BY report_file, StartRow) = 1
),
poffsets(off, measure, dest) AS (
    VALUES (1, 'InventoryOnHand', NULL), (2, 'TransfersInExpected', NULL), (3, 'TransfersInReceived', NULL),
           (4, 'InboundExpected', NULL), (5, 'InboundReceived', NULL), (8, 'TotalSupply', NULL),
           (9, 'GoodSalesShipping', NULL), (15, 'Donations', NULL), (16, 'TransferShippingOut', NULL),
           (27, 'NetAvailable', NULL),
           (17, NULL, 'MPL1'), (18, NULL, 'MPL2_INV'), (19, NULL, 'MPL3'), (20, NULL, 'MPL6-B'), (21, NULL, 'MPL8'),
           (22, NULL, 'MPL9'), (23, NULL, 'MPLW'), (24, NULL, 'FOURSEASON'), (25, NULL, 'FRE-AB')
),
pvals AS (
    SELECT b.report_file, b.StartRow, o.off, o.measure, o.dest, h.DateCol, h.SnapshotDate, trim(x.v, {WS}) AS t
    FROM pblocks b
    CROSS JOIN poffsets o
    JOIN pheader h ON h.report_file = b.report_file
    JOIN rep x ON x.report_file = b.report_file AND x.r = b.StartRow + o.off AND x.c = h.DateCol
),
pnums AS (
    SELECT *, CASE WHEN t = '' THEN 0.0 WHEN regexp_full_match(t, {NUM}) THEN TRY_CAST(t AS DOUBLE) END AS num,
        (t <> '' AND NOT regexp_full_match(t, {NUM})) AS bad
    FROM pvals
),
prejected AS (SELECT DISTINCT report_file FROM pnums WHERE bad),
ppositions AS (
    SELECT b.report_file, b.StartRow, h.LocationCode, b.RawCode AS SKUCode, h.SnapshotDate,
        coalesce(sum(CASE WHEN v.measure = 'InventoryOnHand' THEN v.num END), 0.0) AS InventoryOnHand,
        coalesce(sum(CASE WHEN v.measure = 'TransfersInExpected' THEN v.num END), 0.0) AS TransfersInExpected,
        coalesce(sum(CASE WHEN v.measure = 'TransfersInReceived' THEN v.num END), 0.0) AS TransfersInReceived,
        coalesce(sum(CASE WHEN v.measure = 'InboundExpected' THEN v.num END), 0.0) AS InboundExpected,
        coalesce(sum(CASE WHEN v.measure = 'InboundReceived' THEN v.num END), 0.0) AS InboundReceived,
        coalesce(sum(CASE WHEN v.measure = 'TotalSupply' THEN v.num END), 0.0) AS TotalSupply,
        coalesce(sum(CASE WHEN v.measure = 'GoodSalesShipping' THEN v.num END), 0.0) AS GoodSalesShipping,
        coalesce(sum(CASE WHEN v.measure = 'Donations' THEN v.num END), 0.0) AS Donations,
        coalesce(sum(CASE WHEN v.measure = 'TransferShippingOut' THEN v.num END), 0.0) AS TransferShippingOut,
        coalesce(sum(CASE WHEN v.measure = 'NetAvailable' THEN v.num END), 0.0) AS NetAvailable
    FROM pblocks b
    JOIN pheader h ON h.report_file = b.report_file
    LEFT JOIN pnums v ON v.report_file = b.report_file AND v.StartRow = b.StartRow AND v.DateCol = h.DateCol
    WHERE b.report_file NOT IN (SELECT report_file FROM prejected)
    GROUP BY b.report_file, b.StartRow, h.LocationCode, b.RawCode, h.DateCol, h.SnapshotDate
),
ptransfers AS (
    SELECT v.report_file, v.StartRow, l.LocationCode AS OriginLocationCode, v.dest AS DestLocationCode,
        b.RawCode AS SKUCode, v.SnapshotDate AS ShipDate, v.num AS TransferQty
    FROM pnums v
    JOIN pblocks b ON b.report_file = v.report_file AND b.StartRow = v.StartRow
    JOIN ploc l ON l.report_file = v.report_file
    WHERE v.dest IS NOT NULL AND v.num <> 0 AND v.report_file NOT IN (SELECT report_file FROM prejected)
),
pmerged AS (
    SELECT * FROM ppositions
    QUALIFY report_file = max(report_file) OVER (PARTITION BY LocationCode, SKUCode, SnapshotDate)
)
