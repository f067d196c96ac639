WITH requests AS (
    SELECT DISTINCT request_id, model, json_type(try_cast(request_body AS JSON)) = 'OBJECT' AS well_formed
    FROM scoring_requests
), fields AS (
    SELECT unnest(names) AS field_name, * EXCLUDE (names)
    FROM (VALUES
        (['visit_date'], 'AB', true, 'date', NULL),
        (['age'], 'AB', true, 'whole', 120),
        (['chronic_flag'], 'AB', true, 'whole', 1),
        (['department', 'visit_type', 'gender', 'city', 'insurance_provider'], 'AB', true, 'category', NULL),
        (['risk_score'], 'B', true, 'category', NULL),
        (['billed_amount', 'length_of_stay_hours'], 'B', true, 'number', 1e308),
        (['prior_visit_count', 'prior_high_risk_count', 'prior_rejection_count', 'doctor_load_30d'],
         'AB', false, 'whole', 1e308),
        (['days_since_last_visit', 'provider_prior_claim_count'], 'AB', false, 'number', 1e308),
        (['prior_rejection_rate', 'provider_prior_rejection_rate'], 'AB', false, 'number', 1)
    ) AS kinds(names, models, required, form, most)
), expected AS (
    SELECT request_id, fields.* FROM requests JOIN fields ON contains(models, model) WHERE well_formed
)
SELECT request_id, 'body' AS field_name, 'malformed' AS error_type FROM requests WHERE well_formed IS NOT TRUE
UNION ALL
SELECT request_id, field_name,
       CASE WHEN form IS NULL THEN 'unknown_field'
            WHEN kind IS NULL THEN if(required, 'missing', NULL)
            WHEN kind = 'NULL' THEN if(required, 'invalid', NULL)
            WHEN CASE form
                WHEN 'date' THEN regexp_full_match(text, '\d{4}-\d\d-\d\d') AND try_cast(text AS DATE) IS NOT NULL
                WHEN 'category' THEN kind = 'VARCHAR' AND text IN known[field_name]
                ELSE number BETWEEN 0 AND most AND (form = 'number' OR number = floor(number))
            END IS NOT TRUE THEN 'invalid' END AS error_type
FROM expected FULL JOIN _request_entries USING (request_id, field_name) CROSS JOIN _known
WHERE error_type IS NOT NULL
