SELECT * FROM {{suppress_alerts}} EXCEPT SELECT * FROM stored_alerts
