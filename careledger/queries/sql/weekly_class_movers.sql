WITH reference AS (
    SELECT model, predicted_class AS class_name, count(*) AS n
    FROM prediction_log JOIN _splits USING (visit_id)
    WHERE split_name = 'test'
    GROUP BY ALL
), counts AS (
    SELECT model, date_trunc('week', ts AT TIME ZONE 'UTC')::DATE AS week_start, class_name,
           ifnull(n, 0) AS before, count(*) FILTER (predicted_class = class_name) AS now
    FROM prediction_log JOIN _classes USING (model) LEFT JOIN reference USING (model, class_name)
    GROUP BY ALL
), shares AS (
    SELECT *, now / greatest(sum(now) OVER mix, 1) - before / greatest(sum(before) OVER mix, 1) AS delta,
           (before + 0.5) / sum(before + 0.5) OVER mix AS r, (now + 0.5) / sum(now + 0.5) OVER mix AS c
    FROM counts
    WINDOW mix AS (PARTITION BY model, week_start)
)
SELECT model, week_start, sum(now)::BIGINT AS predictions, sum((c - r) * ln(c / r)) AS mix_psi,
       first(class_name ORDER BY delta DESC, class_name) AS gaining_class, max(delta) AS gain,
       first(class_name ORDER BY delta, class_name) AS losing_class, min(delta) AS loss
FROM shares
GROUP BY model, week_start
