SELECT asset, ts, load_pct, rpm, coolant_temp, oil_press, oil_temp, batt, boost, fuel_rate,
       exh_l, exh_r, total_fuel, smh, fuel_press, crank_press, aftercooler_temp,
       inlet_air_temp, latitude, longitude, vessel_speed, heading,
       abs(exh_l - exh_r) AS exh_diff, cyl_spread, export_id
FROM (SELECT * FROM engine_history UNION ALL BY NAME SELECT * FROM {{latest_samples}})
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY asset, ts ORDER BY export_id NULLS LAST) = 1
