SELECT endpoint, count(*) AS requests, avg(latency_ms) AS mean_ms, quantile_cont(latency_ms, 0.5) AS p50_ms,
       quantile_cont(latency_ms, 0.95) AS p95_ms, quantile_cont(latency_ms, 0.99) AS p99_ms,
       requests / nullif((epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6, 0) AS throughput_rps,
       quantile_disc(latency_ms, 0.95) FILTER (ts > (SELECT max(ts) - INTERVAL 1 HOUR FROM prediction_log))
           AS last_hour_p95_ms
FROM prediction_log
GROUP BY endpoint
