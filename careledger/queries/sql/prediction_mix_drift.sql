WITH log AS (
    SELECT model, predicted_class AS class_name, ts >= max(ts) OVER () - INTERVAL 168 HOUR AS is_current,
           NOT is_current AND ts >= max(ts) OVER () - INTERVAL 336 HOUR AS is_previous,
           NOT is_current AND split_name = 'test' AS is_reference
    FROM prediction_log LEFT JOIN _splits USING (visit_id)
), counts AS (
    SELECT model, class_name, count(*) FILTER (is_reference) AS reference_n, count(*) FILTER (is_current) AS current_n,
           count(*) FILTER (is_previous) AS previous_n
    FROM _classes SEMI JOIN _last_week USING (model) LEFT JOIN log USING (model, class_name)
    GROUP BY model, class_name
), smoothed AS (
    SELECT *, (reference_n + 0.5) / sum(reference_n + 0.5) OVER (PARTITION BY model) AS r,
           (current_n + 0.5) / sum(current_n + 0.5) OVER (PARTITION BY model) AS c,
           (previous_n + 0.5) / sum(previous_n + 0.5) OVER (PARTITION BY model) AS p
    FROM counts
)
SELECT model, class_name, reference_n, current_n,
       reference_n / greatest(sum(reference_n) OVER mix, 1) AS reference_share,
       previous_n / greatest(sum(previous_n) OVER mix, 1) AS previous_share,
       current_n / greatest(sum(current_n) OVER mix, 1) AS current_share,
       current_share - reference_share AS share_delta,
       sum((c - r) * ln(c / r)) OVER mix AS mix_psi, sum((p - r) * ln(p / r)) OVER mix AS previous_psi
FROM smoothed
WINDOW mix AS (PARTITION BY model)
