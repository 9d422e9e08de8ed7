SELECT asset, ts, exh_l, exh_r, abs(exh_l - exh_r) AS exh_diff FROM engine_history
