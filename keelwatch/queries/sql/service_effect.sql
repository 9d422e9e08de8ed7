SELECT record_id, parameter, asset,
       count(*) FILTER (ts::DATE < service_date) AS n_before,
       avg(reading) FILTER (ts::DATE < service_date) AS mean_before,
       count(*) FILTER (ts::DATE > service_date) AS n_after,
       avg(reading) FILTER (ts::DATE > service_date) AS mean_after
FROM service_records JOIN {{parameter_readings}} USING (asset)
WHERE rpm > 0 AND reading IS NOT NULL AND abs(ts::DATE - service_date) BETWEEN 1 AND 30
GROUP BY ALL
