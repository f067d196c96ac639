SELECT id, class_name, is_costly,
       if(json_type(probabilities, class_name) IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
          try_cast(probabilities ->> class_name AS DOUBLE), 0) AS score
FROM prediction_log JOIN _classes USING (model)
