SELECT report_file, report_row, ShipDateKey, LCode AS LocationCode, SKUKey, PSKU AS SKUCode,
    PDescription AS ProductDescription, PCommodity AS Commodity, CustomerKey, DimCustomerName AS CustomerName,
    CShipTo AS ShipToCode, OutstandingQty, UnitPrice
FROM open_demand
