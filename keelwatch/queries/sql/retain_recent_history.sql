SELECT * FROM engine_history WHERE ts >= (SELECT max(ts) - INTERVAL 180 DAY FROM engine_history)
