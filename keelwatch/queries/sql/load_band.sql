SELECT DISTINCT asset, ts, load_pct, printf('%d.0-%d.0', band_low, band_low + 10) AS load_band
FROM {{parameter_readings}}
