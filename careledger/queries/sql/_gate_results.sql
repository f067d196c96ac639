-- One row per logged payload and rule of its model.
SELECT * FROM (
    SELECT id, ts, request_id, model, client_host,
           (text['gender'] IN known['gender']) IS NOT TRUE AS gender_enum,
           (text['visit_type'] IN known['visit_type']) IS NOT TRUE AS visit_type_enum,
           (text['department'] IN known['department']) IS NOT TRUE AS department_enum,
           (text['city'] IN known['city']) IS NOT TRUE AS city_enum,
           (text['insurance_provider'] IN known['insurance_provider']) IS NOT TRUE AS provider_enum,
           (number['age'] BETWEEN 0 AND 120) IS NOT TRUE AS age_range,
           if(model = 'B', (text['risk_score'] IN known['risk_score']) IS NOT TRUE, NULL) AS risk_score_enum,
           if(model = 'B', (number['billed_amount'] < 0) IS TRUE, NULL) AS billed_negative,
           if(model = 'B', (number['length_of_stay_hours'] < 0) IS TRUE, NULL) AS los_negative
    FROM _payload_fields CROSS JOIN _known
) UNPIVOT (broken FOR rule_name IN (COLUMNS('_(enum|range|negative)$')))
