SELECT *, actual_class = 'Rejected' AS rejected, p_costly >= 0.19::DOUBLE AS flag
FROM predictions_with_outcomes
WHERE model = 'B'
