WITH occurrences AS (SELECT DISTINCT asset, ts, code FROM stored_alerts WHERE ts IS NOT NULL),
waits AS (
    SELECT a.asset, a.ts, a.code, b.code AS next_code, min(epoch(b.ts - a.ts)) AS wait
    FROM occurrences a
    JOIN occurrences b
        ON b.asset = a.asset AND b.code <> a.code
        AND b.ts > a.ts AND b.ts <= a.ts + INTERVAL 10 MINUTE
    GROUP BY ALL
)
SELECT code, next_code, count(*) AS n_followed, count(*) / any_value(n) AS share,
       avg(wait) AS mean_wait_seconds, count(DISTINCT asset) AS n_assets
FROM waits JOIN (SELECT code, count(*) AS n FROM occurrences GROUP BY code) USING (code)
GROUP BY ALL
