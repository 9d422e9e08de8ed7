SELECT DISTINCT * FROM {{suppress_alerts}}
