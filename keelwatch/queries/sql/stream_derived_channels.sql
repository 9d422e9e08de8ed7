WITH profiles AS (SELECT asset, target_name FROM asset_rules WHERE kind = 'profile')
SELECT asset, ts,
       coalesce(exh_l, CASE
           WHEN asset IN (SELECT asset FROM profiles WHERE target_name = 'cylinder')
           THEN list_avg([r.reading FOR r IN readings IF r.channel LIKE 'Engine Exhaust Gas Port %'])
       END) AS exh_l,
       CASE
           WHEN asset IN (SELECT asset FROM profiles WHERE target_name = 'electrical')
               AND load_pct > 0
           THEN fuel_rate / load_pct
       END AS fuel_per_load
FROM {{latest_samples}}
