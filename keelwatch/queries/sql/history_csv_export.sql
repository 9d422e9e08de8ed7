SELECT row_number() OVER (ORDER BY asset, ts NULLS FIRST) AS line_no, ts, asset,
       aftercooler_temp, batt, boost, coolant_temp, crank_press, exh_diff, exh_l, exh_r,
       fuel_press, fuel_rate, heading, inlet_air_temp, latitude, load_pct, longitude,
       oil_press, oil_temp, rpm, smh, total_fuel, vessel_speed
FROM (SELECT *, abs(exh_l - exh_r) AS exh_diff FROM engine_history)
