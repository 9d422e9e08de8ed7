-- The distinct timed alerts of the worst severity.
SELECT DISTINCT asset, ts, code FROM stored_alerts WHERE ts IS NOT NULL AND severity = 'High'
