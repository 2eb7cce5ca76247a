SELECT RawSKUCode, FinSKUCode, ProductDescription FROM psku
