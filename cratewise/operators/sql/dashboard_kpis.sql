SELECT s.d AS as_of_date,
    (SELECT count(DISTINCT DateKey) FROM f_inventory) AS available_dates,
    CAST(round_even(coalesce(sup.v, 0), 0) AS BIGINT) AS total_supply,
    CAST(round_even(coalesce(dem.v, 0), 0) AS BIGINT) AS total_demand,
    CAST(round_even(coalesce(sup.v, 0) - coalesce(dem.v, 0), 0) AS BIGINT) AS net_position,
    sup.short AS shortage_count,
    (SELECT CAST(arg_min(DateKey, (-n, DateKey)) AS INTEGER)
     FROM (SELECT DateKey, count(*) AS n FROM f_inventory WHERE NetAvailable < 0 GROUP BY DateKey))
        AS peak_shortage_date,
    (SELECT CASE WHEN sum(ExpectedQty) > 0 THEN round_even(sum(coalesce(ReceivedQty, 0)) / sum(ExpectedQty) * 100, 1)
                 ELSE 0.0 END FROM f_inbound) AS inbound_fill_rate_pct
FROM (SELECT CAST(coalesce(max(CASE WHEN DateKey <= 20260322 THEN DateKey END), max(DateKey)) AS INTEGER) AS d
      FROM f_inventory HAVING count(*) > 0) s
CROSS JOIN LATERAL (SELECT sum(TotalSupply) AS v, count(*) FILTER (WHERE NetAvailable < 0) AS short
                    FROM f_inventory WHERE DateKey = s.d) sup
CROSS JOIN LATERAL (SELECT sum(OutstandingQty) AS v FROM f_demand WHERE ShipDateKey = s.d) dem
