SELECT *, seconds / sum(seconds) OVER (PARTITION BY asset, month) AS share
FROM (
    SELECT asset, date_trunc('month', ts)::DATE AS month,
           floor(load_pct / 10)::BIGINT * 10 AS band_low, sum(span)::BIGINT AS seconds
    FROM (
        SELECT *, epoch(lead(ts) OVER (PARTITION BY asset ORDER BY ts) - ts) AS span
        FROM engine_history
        WHERE ts IS NOT NULL
    )
    WHERE span <= 3600 AND rpm > 0
    GROUP BY ALL
)
