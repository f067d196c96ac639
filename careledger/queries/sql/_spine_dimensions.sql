SELECT dimension, dimension_value, is_rejected, length_of_stay_hours
FROM (SELECT * REPLACE (chronic_flag::VARCHAR AS chronic_flag) FROM _banded_spine)
UNPIVOT (dimension_value FOR dimension IN (
    department, insurance_provider, visit_type, risk_score, billed_band, age_band, gender, chronic_flag))
