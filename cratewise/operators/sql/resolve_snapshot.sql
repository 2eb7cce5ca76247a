SELECT CAST(coalesce(max(CASE WHEN DateKey <= 20260322 THEN DateKey END), max(DateKey)) AS INTEGER)
        AS SnapshotDateKey
FROM f_inventory HAVING count(*) > 0
