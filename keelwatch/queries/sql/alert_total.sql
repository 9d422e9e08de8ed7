SELECT export_id, unit_name,
       coalesce(high_count, 0) + coalesce(medium_count, 0) + coalesce(low_count, 0) AS claimed
FROM alert_summaries
WHERE unit_name <> 'Totals'
