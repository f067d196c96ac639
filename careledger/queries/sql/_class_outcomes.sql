SELECT id, outcome.model, model_version, class_name, score, actual_class,
       actual_class = class_name AS positive, outcome.predicted_class = class_name AS predicted
FROM predictions_with_outcomes AS outcome JOIN prediction_log USING (id) JOIN _logged_scores USING (id)
