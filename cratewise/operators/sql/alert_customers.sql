SELECT AlertID, LocationCode, Commodity, CustomerKey, CustomerName, ShipToCode, ShipDate, SKUKey, SKUCode,
    ProductDescription, FlatCutRate, OrderedQty, UnitPrice
FROM alert_customers
