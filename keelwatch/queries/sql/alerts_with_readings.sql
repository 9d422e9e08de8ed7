SELECT a.*, h.ts AS sample_ts, load_pct, rpm, coolant_temp, oil_press, smh
FROM stored_alerts a
LEFT JOIN engine_history h ON h.asset = a.asset AND epoch(a.ts - h.ts) BETWEEN 0 AND 3600
QUALIFY rank() OVER (PARTITION BY a.asset, a.ts ORDER BY h.ts DESC) = 1
