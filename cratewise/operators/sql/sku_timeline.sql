SELECT m.Date, m.TotalSupply, m.GoodSalesShipping, m.NetAvailable, m.NetAvailable < 0 AS Short
FROM master_view m
JOIN worst w ON m.SKUCode = (SELECT SKUCode FROM products WHERE SKUKey = w.SKUKey)
    AND m.LocationCode = (SELECT LocationCode FROM locations WHERE LocationKey = w.LocationKey)
