WITH ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank, avg(positive::INT) OVER falling AS hit_rate
    FROM _class_outcomes
    WINDOW rising AS (PARTITION BY model, model_version, class_name ORDER BY score),
           falling AS (PARTITION BY model, model_version, class_name ORDER BY score DESC)
)
SELECT model, model_version, class_name,
       count(*) FILTER (positive) AS positives, count(*) FILTER (NOT positive) AS negatives,
       positives / count(*) AS base_rate,
       (sum(mean_rank) FILTER (positive) - positives * (positives + 1) / 2) / (positives * negatives) AS roc_auc,
       avg(hit_rate) FILTER (positive) AS average_precision
FROM ranked
GROUP BY model, model_version, class_name
HAVING positives > 0 AND negatives > 0
