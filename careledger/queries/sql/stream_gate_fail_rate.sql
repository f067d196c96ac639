SELECT model, to_timestamp(epoch_us(ts) // 3600000000 * 3600) AS hour_start, count(DISTINCT id) AS checked_rows,
       count(DISTINCT request_id) FILTER (broken) AS offending_requests,
       offending_requests / checked_rows AS fail_rate, fail_rate > 0.01 AS alert
FROM _gate_results
GROUP BY model, hour_start
