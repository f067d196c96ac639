SELECT to_timestamp(epoch_us(ts) // 3600000000 * 3600) AS hour_start, model, predicted_class, count(*) AS predictions
FROM prediction_log
GROUP BY ALL
