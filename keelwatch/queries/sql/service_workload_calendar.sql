WITH occurrences AS (
    SELECT *, unnest(range(((DATE '2026-01-01' - last_ts::DATE) * rate / target)::BIGINT + 2)) AS k
    FROM {{counter_due_dates}}
    WHERE counter = 'smh' AND due IS NOT NULL
)
SELECT date_trunc('month', day)::DATE AS month, plan_id, model, task,
       count(*) AS n_services, count(DISTINCT asset) AS n_assets
FROM (SELECT *, last_ts::DATE + trunc((remaining + k * target) / rate)::INT AS day FROM occurrences)
WHERE day <= DATE '2025-12-31'
GROUP BY ALL
