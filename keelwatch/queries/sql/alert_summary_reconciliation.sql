SELECT export_id, unit_name, claimed, coalesce(n, 0) AS found,
       coalesce(claimed > 0, false) AS selected,
       CASE WHEN claimed IS NULL THEN 'unlisted' WHEN claimed = found THEN 'match'
            WHEN found = 0 THEN 'no_sheet' ELSE 'mismatch' END AS verdict
FROM (SELECT export_id, unit_name, max(claimed) AS claimed FROM {{alert_total}} GROUP BY ALL)
FULL JOIN (SELECT export_id, unit_name, count(*) AS n FROM alert_rows GROUP BY ALL)
    USING (export_id, unit_name)
WHERE unit_name <> 'Totals'
