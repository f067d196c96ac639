SELECT DISTINCT model, class_name, score,
       count(*) FILTER (positive) OVER at_least AS true_positives,
       count(*) FILTER (NOT positive) OVER at_least AS false_positives,
       true_positives / count(*) FILTER (positive) OVER whole AS recall_rate,
       false_positives / count(*) FILTER (NOT positive) OVER whole AS false_positive_rate,
       true_positives / (true_positives + false_positives) AS precision_rate
FROM _class_outcomes
WINDOW whole AS (PARTITION BY model, class_name), at_least AS (PARTITION BY model, class_name ORDER BY score DESC)
QUALIFY bool_or(positive) OVER whole AND NOT bool_and(positive) OVER whole
