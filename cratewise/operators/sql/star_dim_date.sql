SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS DateKey, CAST(d AS DATE) AS Date, CAST(day(d) AS INTEGER) AS Day,
    CAST(weekofyear(d) AS INTEGER) AS Week, CAST(month(d) AS INTEGER) AS Month, strftime(d, '%B') AS MonthName,
    'FY' || strftime(d, '%y') || '-M' || strftime(d, '%m') AS FiscalMonth,
    CAST(year(d) AS VARCHAR) || 'Q' || CAST(quarter(d) AS VARCHAR) AS FiscalQuarter,
    CAST(year(d) AS INTEGER) AS FiscalYear
FROM (SELECT unnest(generate_series(min(x), max(x), INTERVAL 1 DAY)) AS d
      FROM (SELECT DeliveryDate AS x FROM inbound UNION ALL SELECT ShipmentDate FROM sales
            UNION ALL SELECT ReadyDate FROM sales UNION ALL SELECT SnapshotDate FROM ppositions))
