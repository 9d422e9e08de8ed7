SELECT *, right(unit_name, 8) AS asset FROM {{units_with_alerts}}
