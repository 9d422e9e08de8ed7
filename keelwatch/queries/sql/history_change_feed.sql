WITH after AS (
    SELECT asset, ts, channel, reading, true AS in_after
    FROM {{telemetry_history}}
    UNPIVOT INCLUDE NULLS (reading FOR channel IN (
        load_pct, rpm, coolant_temp, oil_press, oil_temp, batt, boost, fuel_rate, exh_l,
        exh_r, total_fuel, smh, fuel_press, crank_press, aftercooler_temp, inlet_air_temp,
        latitude, longitude, vessel_speed, heading
    ))
),
before AS (SELECT asset, ts, channel, reading, true AS in_before FROM {{channel_readings}}),
compared AS (
    SELECT asset, ts,
           CASE WHEN in_before IS NULL THEN 'insert' WHEN in_after IS NULL THEN 'expire'
                ELSE 'update' END AS change,
           list(channel ORDER BY channel)
               FILTER (before.reading IS DISTINCT FROM after.reading) AS differing,
           count(before.reading) FILTER (after.reading IS NULL) AS blanked
    FROM before FULL JOIN after USING (asset, ts, channel)
    GROUP BY ALL
)
SELECT asset, ts, change,
       CASE WHEN change = 'update' THEN differing END AS changed_channels,
       CASE WHEN change = 'update' THEN blanked::INT END AS n_blanked
FROM compared
WHERE change <> 'update' OR differing IS NOT NULL
