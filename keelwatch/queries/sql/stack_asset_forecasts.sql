SELECT * FROM {{maintenance_forecast}}
