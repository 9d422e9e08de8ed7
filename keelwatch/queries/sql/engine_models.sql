-- Each registered asset with the model of its first entry.
SELECT asset, model
FROM asset_registry
WHERE asset IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY asset ORDER BY entry_id) = 1
