SELECT * FROM {{median_daily_usage}} JOIN {{latest_counters}} USING (asset)
