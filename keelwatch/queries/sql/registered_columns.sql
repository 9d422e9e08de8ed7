-- The columns of the logs of registered assets.
SELECT * FROM {{log_columns}} WHERE asset IN (SELECT asset FROM asset_registry)
