WITH RECURSIVE passes AS (
    SELECT asset, parameter, band_low, count(*) AS n, list(reading) AS kept, 0 AS rounds
    FROM {{parameter_readings}}
    WHERE load_pct IS NOT NULL AND reading IS NOT NULL
    GROUP BY asset, parameter, band_low
    UNION ALL
    SELECT asset, parameter, band_low, n,
           [x FOR x IN kept IF abs(x - mean) <= reach] AS fewer, rounds + 1
    FROM (
        SELECT *, list_avg(kept) AS mean, 3 * coalesce(list_stddev_samp(kept), 0) + 1e-6 AS reach
        FROM passes
    )
    WHERE list_max(kept) - mean > reach OR mean - list_min(kept) > reach
)
SELECT asset, parameter, band_low, len(kept) AS n_kept, n - len(kept) AS n_removed,
       list_avg(kept) AS mean, list_stddev_samp(kept) AS stddev, rounds
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY asset, parameter, band_low)
