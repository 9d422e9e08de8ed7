SELECT asset, ts, parameter, reading FROM {{parameter_readings}} WHERE reading IS NOT NULL
