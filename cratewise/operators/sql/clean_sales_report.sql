SELECT report_file, report_row, LocationCode, VendorName, ShipmentDate, ReadyDate, SalesType, SalesOrderNumber,
    CustomerName, ShipToCode, SKUCode, ProductDescription, Commodity, OriginalQty, FinishedQty, OutstandingQty,
    UnitPrice, AllocatedFlag
FROM sales
