-- One row per timed sample and trend parameter, null readings included.
SELECT asset, ts, rpm, load_pct, parameter, reading,
       date_trunc('month', ts)::DATE AS month,
       floor(load_pct / 10)::BIGINT * 10 AS band_low
FROM (SELECT *, abs(exh_l - exh_r) AS exh_diff FROM engine_history WHERE ts IS NOT NULL)
UNPIVOT INCLUDE NULLS (reading FOR parameter IN (
    batt, boost, coolant_temp, crank_press, exh_diff, exh_l, exh_r, fuel_press, fuel_rate,
    inlet_air_temp, oil_press, oil_temp
))
