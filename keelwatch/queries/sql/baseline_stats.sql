SELECT * FROM {{trend_baseline_stats}}
