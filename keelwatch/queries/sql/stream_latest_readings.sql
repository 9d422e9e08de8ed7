SELECT DISTINCT ON (asset, channel) asset, channel, ts, reading
FROM {{channel_readings}}
WHERE reading IS NOT NULL
ORDER BY ts DESC
