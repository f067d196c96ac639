SELECT claim_status, count(*) AS claims, count(approved_amount) AS approved_present,
       claims - approved_present AS approved_missing, count(payment_days) AS payment_days_present,
       round((100 * approved_missing / claims)::DECIMAL(38,10), 2)::DOUBLE AS approved_missing_pct,
       round((100 * payment_days_present / claims)::DECIMAL(38,10), 2)::DOUBLE AS payment_days_present_pct,
       round(avg(approved_ratio)::DECIMAL(38,12), 3)::DOUBLE AS ratio_mean,
       round(stddev_samp(approved_ratio), 3) AS ratio_std,
       round(min(approved_ratio)::DECIMAL(38,12), 3)::DOUBLE AS ratio_min,
       round(max(approved_ratio)::DECIMAL(38,12), 3)::DOUBLE AS ratio_max
FROM _banded_spine
GROUP BY claim_status
