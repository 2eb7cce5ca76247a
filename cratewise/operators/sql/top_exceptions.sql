SELECT CAST(row_number() OVER (ORDER BY Shortage_Variance DESC, PONumber, VendorName, LocationCode) AS INTEGER)
        AS "Rank", PONumber, VendorName, LocationCode, Shortage_Variance
FROM overnight ORDER BY "Rank" LIMIT 5
