SELECT alert_id, ship_to_code, sku_code, ship_date,
    arg_max(struct_pack(q := final_qty), (edited_at, override_id)).q AS final_qty,
    max(edited_at) AS edited_at,
    arg_max(override_id, (edited_at, override_id)) AS override_id,
    count(*) AS Edits
FROM (SELECT DISTINCT ON (override_id) override_id, trim(alert_id) AS alert_id, trim(ship_to_code) AS ship_to_code,
          trim(sku_code) AS sku_code, ship_date, final_qty, edited_at
      FROM allocation_overrides)
GROUP BY ALL
