SELECT a.*, count(h.ts) AS n_samples, avg(load_pct) AS mean_load,
       max(coolant_temp) AS max_coolant_temp, min(oil_press) AS min_oil_press,
       max(abs(exh_l - exh_r)) AS max_exh_diff
FROM {{severe_occurrences}} a
LEFT JOIN engine_history h ON h.asset = a.asset AND h.ts >= a.ts - INTERVAL 6 HOUR AND h.ts < a.ts
GROUP BY ALL
