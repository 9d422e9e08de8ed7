SELECT asset, ts AS gap_start, lead(ts) OVER in_time AS gap_end,
       epoch(coalesce(gap_end, max(ts) OVER ()) - ts)::BIGINT AS gap_seconds,
       lead(smh) OVER in_time - smh AS hours_unseen
FROM engine_history
WHERE ts IS NOT NULL
WINDOW in_time AS (PARTITION BY asset ORDER BY ts)
QUALIFY gap_seconds > 86400
