SELECT * FROM {{trend_monthly_stats}}
