SELECT period_name, group_name, level_value, count(*) AS level_rows, avg(rejected::INT) AS base_rate,
       avg(flag::INT) AS selection_rate, avg(flag::INT) FILTER (rejected) AS recall_rate,
       avg(flag::INT) FILTER (NOT rejected) AS false_positive_rate, avg(rejected::INT) FILTER (flag) AS precision_rate,
       avg(p_costly - rejected::INT) AS calibration_gap
FROM (
    SELECT 'all' AS period_name, * FROM _claim_outcomes
    UNION ALL
    SELECT 'last_week', * FROM _claim_outcomes SEMI JOIN _last_week USING (id)
) UNPIVOT (level_value FOR group_name IN (gender, age_band, city, insurance_provider))
GROUP BY ALL
