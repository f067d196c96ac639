WITH chosen AS (
    SELECT ifnull(first(threshold_pct ORDER BY net_recovered DESC, threshold_pct DESC), 19) AS threshold_pct
    FROM threshold_sweep
    WHERE split_name = 'val'
)
SELECT threshold_pct, count(*) AS test_rows, count(*) FILTER (rejected) AS costly_total,
       count(*) FILTER (review) AS flagged, count(*) FILTER (review AND rejected) AS caught,
       caught / greatest(costly_total, 1) AS recall_rate, caught / greatest(flagged, 1) AS precision_rate,
       sum(if(rejected, leakage_amount, 0))::DECIMAL(22,2) AS leakage_total,
       sum(if(review AND rejected, leakage_amount, 0))::DECIMAL(22,2) AS leakage_caught,
       (0.4 * leakage_caught)::DOUBLE AS leakage_recovered, (1500 * flagged)::DOUBLE AS review_cost,
       leakage_recovered - review_cost AS net_recovered,
       greatest(max(visit_date) - min(visit_date), 1) / 30.44 AS months_in_window,
       flagged / months_in_window AS alerts_per_month, 12 * leakage_recovered / months_in_window AS recovered_per_year
FROM (SELECT *, p_costly >= threshold_pct / 100 AS review FROM _claim_outcomes CROSS JOIN chosen)
WHERE split_name = 'test'
GROUP BY threshold_pct
