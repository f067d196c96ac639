-- The signal screen without its random noise floor.
WITH cells AS (
    SELECT *, feature NOT IN (SELECT feature FROM _model_inputs WHERE NOT is_number) AS is_number,
           coalesce(x, median(x) OVER (PARTITION BY feature), 0) AS filled
    FROM _frame_cells
    WHERE feature NOT LIKE 'target%' AND feature NOT IN ('patient_id', 'visit_date', 'visit_month', 'day_name')
), sorted AS (
    SELECT feature, list(filled ORDER BY filled) AS xs, count(*) - 1 AS last
    FROM cells WHERE is_number GROUP BY feature HAVING count(DISTINCT filled) >= 25
), cuts AS (
    -- The sample is binned by its own deciles, so the next value up separates it just like the decile itself.
    SELECT feature,
           [xs[(last * k + 9) // 10 + 1] FOR k IN range(1, 10)
            IF xs[(last * k + 9) // 10 + 1] > xs[1] AND xs[last * k // 10 + 1] < xs[-1]] AS edges
    FROM sorted
), levels AS (
    SELECT visit_id, feature,
           CASE WHEN edges IS NOT NULL THEN len([e FOR e IN edges IF e <= filled])::VARCHAR
                WHEN is_number THEN filled::VARCHAR ELSE cell END AS level
    FROM cells LEFT JOIN cuts USING (feature)
), joint AS (
    SELECT model, feature, level, target, count(*) / sum(count(*)) OVER (PARTITION BY model, feature) AS p
    FROM levels JOIN (
        SELECT visit_id, unnest(['A', 'B']) AS model, unnest([risk_score, claim_status]) AS target
        FROM visit_billing_spine
    ) USING (visit_id)
    GROUP BY model, feature, level, target
), margins AS (
    SELECT *, sum(p) OVER (PARTITION BY model, feature, level) AS p_level,
           sum(p) OVER (PARTITION BY model, feature, target) AS p_target
    FROM joint
)
SELECT model, feature,
       model = 'B' OR feature NOT IN (SELECT feature FROM _model_inputs WHERE b_only) AS model_allowed,
       round(sum(p * ln(p / p_level / p_target)), 5) AS mutual_info,
       round(100 * sum(p * ln(p / p_level / p_target)) / nullif(-sum(p * ln(p_target)), 0), 3) AS pct_of_entropy
FROM margins
GROUP BY model, feature
