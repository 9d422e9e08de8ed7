SELECT * FROM stored_alerts UNION SELECT * FROM {{suppress_alerts}}
