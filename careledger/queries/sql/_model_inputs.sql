WITH inputs AS (
    SELECT unnest(names) AS feature, is_number, b_only
    FROM (VALUES
        (['prior_visit_count', 'prior_high_risk_count', 'prior_rejection_count', 'days_since_last_visit',
          'prior_rejection_rate', 'age', 'chronic_flag', 'doctor_load_30d', 'provider_prior_claim_count',
          'provider_prior_rejection_rate', 'month', 'day_of_week', 'week_of_year'], true, false),
        (['is_first_visit', 'has_prior_visit', 'department', 'visit_type', 'age_band', 'gender', 'city',
          'insurance_provider', 'is_weekend'], false, false),
        (['length_of_stay_hours', 'billed_amount', 'log_billed_amount'], true, true),
        (['los_at_floor', 'risk_score', 'billed_band', 'billed_at_floor'], false, true)
    ) AS kinds(names, is_number, b_only)
)
SELECT unnest(if(b_only, ['B'], ['A', 'B'])) AS model, * FROM inputs
