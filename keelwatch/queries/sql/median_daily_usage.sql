SELECT asset, median(smh_used) AS smh_by_day, median(fuel_used) AS fuel_by_day
FROM {{daily_counter_usage}}
GROUP BY asset
