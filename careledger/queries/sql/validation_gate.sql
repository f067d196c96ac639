WITH checked AS (SELECT * FROM _gate_results SEMI JOIN _last_week USING (id)), totals AS (
    SELECT model, count(DISTINCT id) AS checked_rows, count(DISTINCT request_id) FILTER (broken) AS offending_requests,
           offending_requests / checked_rows AS fail_rate, fail_rate <= 0.01 AS passed
    FROM checked
    GROUP BY model
), rules AS (
    SELECT model, rule_name,
           if(rule_name IN ('department_enum', 'city_enum', 'provider_enum'), 'WARN', 'ERROR') AS severity,
           count(*) FILTER (broken) AS n_offending
    FROM checked
    GROUP BY ALL
)
SELECT * FROM rules JOIN totals USING (model)
