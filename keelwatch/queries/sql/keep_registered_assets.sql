SELECT * FROM {{conform_alerts}} SEMI JOIN asset_registry USING (asset)
