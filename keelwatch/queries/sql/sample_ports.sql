-- Each clean sample with the list of its exhaust port readings.
SELECT *, [r.reading FOR r IN readings IF r.channel LIKE 'Engine Exhaust Gas Port %'] AS ports
FROM {{parsed_lines}}
WHERE ts IS NOT NULL
