SELECT 'Fact_Inbound' AS FactTable, 'SKUKey' AS KeyColumn, count(*) FILTER (WHERE SKUKey = -1) AS OrphanRows
    FROM f_inbound
UNION ALL SELECT 'Fact_Inbound', 'LocationKey', count(*) FILTER (WHERE LocationKey = -1) FROM f_inbound
UNION ALL SELECT 'Fact_Inbound', 'DeliveryDateKey', 0 FROM (SELECT 1)
UNION ALL SELECT 'Fact_Inbound', 'VendorKey', count(*) FILTER (WHERE VendorKey = -1) FROM f_inbound
UNION ALL SELECT 'Fact_Demand', 'SKUKey', count(*) FILTER (WHERE SKUKey = -1) FROM f_demand
UNION ALL SELECT 'Fact_Demand', 'LocationKey', count(*) FILTER (WHERE LocationKey = -1) FROM f_demand
UNION ALL SELECT 'Fact_Demand', 'ShipDateKey', 0 FROM (SELECT 1)
UNION ALL SELECT 'Fact_Inventory', 'SKUKey', count(*) FILTER (WHERE SKUKey = -1) FROM f_inventory
UNION ALL SELECT 'Fact_Inventory', 'LocationKey', count(*) FILTER (WHERE LocationKey = -1) FROM f_inventory
UNION ALL SELECT 'Fact_Inventory', 'DateKey', 0 FROM (SELECT 1)
