WITH summary AS (
    SELECT count(*) AS total,
           count(*) FILTER (billing_date < visit_date) AS billing_before_visit,
           count(*) FILTER (billing_date = visit_date) AS billing_on_visit,
           count(*) FILTER (billing_date > visit_date) AS billing_after_visit,
           count(*) FILTER (abs(billing_lag_days) > 30) AS lag_over_30_days,
           count(*) FILTER (visit_date < registration_date) AS visit_before_registration
    FROM visit_billing_spine
)
SELECT relation_name, n AS visits, round((100 * n / nullif(total, 0))::DECIMAL(38,10), 2)::DOUBLE AS measure
FROM summary UNPIVOT (n FOR relation_name IN (COLUMNS(* EXCLUDE total)))
UNION ALL
SELECT 'lag_mean', NULL, round(avg(billing_lag_days)::DECIMAL(38,10), 2)::DOUBLE FROM visit_billing_spine
UNION ALL
SELECT 'lag_std', NULL, round(stddev_samp(billing_lag_days), 2) FROM visit_billing_spine
