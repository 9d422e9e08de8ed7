SELECT * FROM {{trend_monthly_stats}} ORDER BY asset, parameter, month, load_band NULLS FIRST
