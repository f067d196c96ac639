SELECT split_name, threshold_pct,
       count(*) FILTER (review) AS flagged, count(*) FILTER (review AND rejected) AS caught,
       flagged / count(*) AS flagged_rate, caught / greatest(count(*) FILTER (rejected), 1) AS recall_rate,
       caught / greatest(flagged, 1) AS precision_rate,
       sum(recovered)::DOUBLE AS leakage_recovered, (1500 * flagged)::DOUBLE AS review_cost,
       (sum(recovered) - 1500 * flagged)::DOUBLE AS net_recovered
FROM (
    SELECT *, pct::INTEGER AS threshold_pct, p_costly >= pct / 100 AS review,
           if(review AND rejected, 0.4 * leakage_amount, 0) AS recovered
    FROM _claim_outcomes CROSS JOIN range(2, 41) AS thresholds(pct)
)
GROUP BY split_name, threshold_pct
