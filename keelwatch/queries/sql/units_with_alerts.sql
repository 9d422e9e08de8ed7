SELECT DISTINCT export_id, unit_name
FROM alert_summaries
WHERE unit_name <> 'Totals'
  AND coalesce(high_count, 0) + coalesce(medium_count, 0) + coalesce(low_count, 0) > 0
