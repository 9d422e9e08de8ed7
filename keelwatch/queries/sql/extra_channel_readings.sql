SELECT asset, ts, channel, profile, reading
FROM (SELECT asset, ts, unnest(readings, recursive := true) FROM {{latest_samples}})
JOIN (SELECT DISTINCT channel, profile FROM header_aliases WHERE profile IS NOT NULL)
    USING (channel)
