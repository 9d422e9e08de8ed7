SELECT asset, task, max(smh) AS done_smh, min(p.target_smh) AS target_smh, last_smh,
       last_smh - max(smh) - min(p.target_smh) AS hours_overdue
FROM service_records
JOIN {{engine_models}} USING (asset)
JOIN service_plans p USING (model, task)
JOIN {{latest_counters}} USING (asset)
WHERE smh > 0 AND p.target_smh > 0
GROUP BY asset, task, last_smh
HAVING hours_overdue > 0
