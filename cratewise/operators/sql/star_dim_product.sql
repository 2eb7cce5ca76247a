SELECT SKUKey, SKUCode, FinSKUCode, ProductDescription, Commodity, PackWeight, CountCt, Grade, ProductGroup
FROM products
