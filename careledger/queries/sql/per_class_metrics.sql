SELECT * EXCLUDE (n),
       sum(hits) OVER served / n AS accuracy,
       avg(recall_rate) FILTER (actual_rows > 0) OVER served AS balanced_accuracy,
       avg(f1) OVER served AS macro_f1
FROM (
    SELECT model, model_version, class_name, count(*) AS n, count(*) FILTER (positive) AS actual_rows,
           count(*) FILTER (predicted) AS predicted_rows, count(*) FILTER (positive AND predicted) AS hits,
           hits / greatest(predicted_rows, 1) AS precision_rate, hits / greatest(actual_rows, 1) AS recall_rate,
           2 * hits / greatest(actual_rows + predicted_rows, 1) AS f1,
           actual_rows / n AS actual_share, predicted_rows / n AS predicted_share
    FROM _class_outcomes
    GROUP BY model, model_version, class_name
)
WINDOW served AS (PARTITION BY model, model_version)
