WITH blocked AS (SELECT bad_text FROM invalid_values WHERE list_name = 'alert')
SELECT *
FROM (
    SELECT asset, ts,
           if(alert_type IN (FROM blocked), NULL, alert_type) AS alert_type,
           if(alert_source IN (FROM blocked), NULL, alert_source) AS alert_source,
           if(code IN (FROM blocked), NULL, code) AS code,
           if(severity IN (FROM blocked), NULL, severity) AS severity,
           if(description IN (FROM blocked), NULL, description) AS description
    FROM {{keep_registered_assets}}
)
WHERE code IS NOT NULL
