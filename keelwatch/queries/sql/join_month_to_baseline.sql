SELECT * EXCLUDE (status) FROM {{trend_report}}
