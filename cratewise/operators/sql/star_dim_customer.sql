SELECT CustomerKey, ShipToCode, DimCustomerName AS CustomerName, CustomerType FROM customers
