SELECT asset, cutoff,
       count(*) FILTER (ts >= cutoff) AS n_kept,
       count(*) FILTER (ts < cutoff) AS n_expired,
       count(*) FILTER (ts IS NULL) AS n_untimed,
       min(ts) FILTER (ts >= cutoff) AS first_kept_ts
FROM (SELECT asset, ts, max(ts) OVER () - INTERVAL 180 DAY AS cutoff FROM engine_history)
GROUP BY asset, cutoff
