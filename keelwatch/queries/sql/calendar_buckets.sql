SELECT DISTINCT asset, ts, ts::DATE AS day, month FROM {{parameter_readings}}
