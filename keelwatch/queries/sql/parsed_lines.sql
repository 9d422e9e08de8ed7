-- Each line of a registered asset that has a reading, whether or not it has a time.
SELECT export_id, file_seq, row_seq, asset, is_child,
       max(ts) FILTER (channel = 'ts') AS ts,
       max(reading) FILTER (channel = 'load_pct') AS load_pct,
       max(reading) FILTER (channel = 'rpm') AS rpm,
       max(reading) FILTER (channel = 'coolant_temp') AS coolant_temp,
       max(reading) FILTER (channel = 'oil_press') AS oil_press,
       max(reading) FILTER (channel = 'oil_temp') AS oil_temp,
       max(reading) FILTER (channel = 'batt') AS batt,
       max(reading) FILTER (channel = 'boost') AS boost,
       max(reading) FILTER (channel = 'fuel_rate') AS fuel_rate,
       max(reading) FILTER (channel = 'exh_l') AS exh_l,
       max(reading) FILTER (channel = 'exh_r') AS exh_r,
       max(reading) FILTER (channel = 'total_fuel') AS total_fuel,
       max(reading) FILTER (channel = 'smh') AS smh,
       max(reading) FILTER (channel = 'fuel_press') AS fuel_press,
       max(reading) FILTER (channel = 'crank_press') AS crank_press,
       max(reading) FILTER (channel = 'aftercooler_temp') AS aftercooler_temp,
       max(reading) FILTER (channel = 'inlet_air_temp') AS inlet_air_temp,
       max(reading) FILTER (channel = 'latitude') AS latitude,
       max(reading) FILTER (channel = 'longitude') AS longitude,
       max(reading) FILTER (channel = 'vessel_speed') AS vessel_speed,
       max(reading) FILTER (channel = 'heading') AS heading,
       coalesce(
           max(reading) FILTER (channel = 'Diff_Temp_Cilindro'),
           max(reading) FILTER (is_port) - min(reading) FILTER (is_port)
       ) AS cyl_spread,
       list({'channel': channel, 'reading': reading}) FILTER (reading IS NOT NULL) AS readings
FROM (
    SELECT *, CASE WHEN channel <> 'ts' AND NOT is_invalid THEN number END AS reading,
           channel LIKE 'Engine Exhaust Gas Port %' AS is_port
    FROM {{mapped_cells}}
)
LEFT JOIN {{time_texts}} ON cell = time_text
GROUP BY export_id, file_seq, row_seq, asset, is_child
HAVING count(reading) > 0
