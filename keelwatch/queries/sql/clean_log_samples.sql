SELECT * EXCLUDE (readings) FROM {{parsed_lines}} WHERE ts IS NOT NULL
