SELECT a.*, count(h.ts) AS n_samples, max(load_pct) AS max_load,
       max(coolant_temp) AS max_coolant_temp, min(oil_press) AS min_oil_press
FROM {{severe_occurrences}} a
LEFT JOIN engine_history h
    ON h.asset = a.asset AND h.ts BETWEEN a.ts - INTERVAL 15 MINUTE AND a.ts + INTERVAL 15 MINUTE
GROUP BY ALL
