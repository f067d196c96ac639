SELECT * FROM prediction_log WHERE ts >= (SELECT max(ts) - INTERVAL 168 HOUR FROM prediction_log)
