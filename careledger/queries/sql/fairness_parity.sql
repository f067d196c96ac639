SELECT *,
       recall_gap IS NOT NULL
           AND row_number() OVER (PARTITION BY period_name ORDER BY round(recall_gap, 12) DESC, group_name) = 1
           AS is_worst
FROM (
    SELECT period_name, group_name, count(*) AS levels,
           max(selection_rate) - min(selection_rate) AS selection_gap,
           min(selection_rate) / nullif(max(selection_rate), 0) AS selection_ratio,
           max(recall_rate) - min(recall_rate) AS recall_gap,
           min(recall_rate) / nullif(max(recall_rate), 0) AS recall_ratio,
           max(false_positive_rate) - min(false_positive_rate) AS fpr_gap,
           min(false_positive_rate) / nullif(max(false_positive_rate), 0) AS fpr_ratio,
           (selection_ratio >= 0.8 - 1e-12) IS TRUE AS four_fifths_pass
    FROM _group_rates
    GROUP BY period_name, group_name
)
