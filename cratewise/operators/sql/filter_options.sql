SELECT Kind, Value, CAST(row_number() OVER (PARTITION BY Kind ORDER BY o1 NULLS LAST, Value) AS INTEGER) AS SortKey
FROM (
    SELECT DISTINCT 'commodity' AS Kind, Commodity AS Value, NULL AS o1 FROM products WHERE Commodity IS NOT NULL
    UNION ALL SELECT DISTINCT 'location', LocationCode, NULL FROM locations WHERE LocationType IN ('MPL', 'DC')
    UNION ALL SELECT DISTINCT 'inventory_date', CAST(DateKey AS VARCHAR), NULL FROM f_inventory
    UNION ALL SELECT DISTINCT 'delivery_date', CAST(DeliveryDateKey AS VARCHAR), NULL FROM f_inbound
    UNION ALL SELECT DISTINCT 'shortage_date', CAST(DateKey AS VARCHAR), NULL FROM f_inventory WHERE NetAvailable < 0
    UNION ALL SELECT 'sku', SKUCode, min(Commodity) FROM products WHERE SKUCode IS NOT NULL GROUP BY SKUCode
)
