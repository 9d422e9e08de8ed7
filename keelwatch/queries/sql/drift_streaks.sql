WITH marked AS (
    SELECT *, max(month) OVER (PARTITION BY asset) AS latest,
           (lag(status) OVER by_month = status
            AND lag(month) OVER by_month + INTERVAL 1 MONTH = month) IS NOT TRUE AS starts
    FROM {{trend_report}}
    WINDOW by_month AS (PARTITION BY asset, parameter ORDER BY month)
)
SELECT asset, parameter, min(month) AS first_month, max(month) AS last_month, status,
       count(*)::INT AS n_months, max(month) = max(latest) AS is_open
FROM (
    SELECT *, sum(starts::INT) OVER (PARTITION BY asset, parameter ORDER BY month) AS streak
    FROM marked
)
WHERE status IN ('above', 'below')
GROUP BY asset, parameter, status, streak
HAVING count(*) >= 2
