SELECT asset, start_ts, end_ts, n_samples, max_load FROM {{engine_run_sessions}}
