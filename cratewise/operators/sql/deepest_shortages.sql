SELECT CAST(row_number() OVER (ORDER BY t.Net_Position, t.SKUCode) AS INTEGER) AS "Rank", t.SKUCode,
    t.SKUCode || '  ' || coalesce(substr(p.ProductDescription, 1, 45), '') AS Label, t.Net_Position
FROM (SELECT SKUCode, sum(Net_Position) AS Net_Position FROM master_view WHERE SKUCode IS NOT NULL
      GROUP BY SKUCode ORDER BY Net_Position, SKUCode LIMIT 15) t
LEFT JOIN products p ON p.SKUCode = t.SKUCode
