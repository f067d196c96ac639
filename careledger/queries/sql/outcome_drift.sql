WITH scoped AS (
    SELECT visit_month, unnest([department, NULL]) AS department, billed_band, billed_amount, is_rejected, risk_score,
           split_name
    FROM _banded_spine JOIN _splits USING (visit_id)
), months AS (
    SELECT visit_month, department, count(*) AS visits, avg(is_rejected::INT) AS rejection_rate,
           [count_if(risk_score = 'Low'), count_if(risk_score = 'Medium'), count_if(risk_score = 'High')]::DOUBLE[] AS c
    FROM scoped GROUP BY ALL
), training AS (
    SELECT department, count(*) AS train_rows,
           [count_if(risk_score = 'Low'), count_if(risk_score = 'Medium'), count_if(risk_score = 'High')]::DOUBLE[] AS r
    FROM scoped WHERE split_name = 'train' GROUP BY ALL
), peaks AS (
    SELECT visit_month, department, billed_band AS peak_band
    FROM scoped GROUP BY visit_month, department, billed_band HAVING bool_or(is_rejected)
    QUALIFY row_number() OVER (
        PARTITION BY visit_month, department ORDER BY count_if(is_rejected) / count(*) DESC, min(billed_amount)
    ) = 1
)
SELECT m.visit_month, m.department, visits, rejection_rate,
       m.department IS NULL AND rejection_rate NOT BETWEEN 0.11 AND 0.17 AS rate_trigger,
       peak_band, ifnull(peak_band != '15k-30k', false) AS peak_trigger,
       c[3] / visits AS high_risk_share, r[3] / train_rows AS train_high_risk_share,
       list_sum([
           ((c[i] + 0.5) / (visits + 1.5) - (r[i] + 0.5) / (train_rows + 1.5))
               * ln((c[i] + 0.5) / (visits + 1.5) / ((r[i] + 0.5) / (train_rows + 1.5)))
           FOR i IN [1, 2, 3]
       ]) AS risk_psi,
       ifnull(risk_psi > 0.20, false) AS risk_trigger
FROM months AS m
LEFT JOIN training AS t ON m.department IS NOT DISTINCT FROM t.department
LEFT JOIN peaks AS p ON m.department IS NOT DISTINCT FROM p.department AND m.visit_month = p.visit_month
