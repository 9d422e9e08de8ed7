SELECT DISTINCT ON (asset) * FROM service_records WHERE asset IS NOT NULL ORDER BY record_id
