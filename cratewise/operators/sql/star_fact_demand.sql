SELECT report_file, report_row, ShipDateKey, ReadyDateKey, SKUKey, LocationKey, CustomerKey, SalesOrderNumber,
    OriginalQty, OutstandingQty, UnitPrice, AllocatedFlag, SalesType
FROM f_demand
