-- One row per timed sample and standard channel, null readings included.
SELECT asset, ts, is_running, channel, reading
FROM (SELECT *, rpm > 0 AS is_running FROM engine_history WHERE ts IS NOT NULL)
UNPIVOT INCLUDE NULLS (reading FOR channel IN (
    load_pct, rpm, coolant_temp, oil_press, oil_temp, batt, boost, fuel_rate, exh_l, exh_r,
    total_fuel, smh, fuel_press, crank_press, aftercooler_temp, inlet_air_temp, latitude,
    longitude, vessel_speed, heading
))
