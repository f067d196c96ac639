SELECT visit_line, patient_line, bill_line, visit_id, broken <> '' AS is_excluded, broken AS broken_rules
FROM (
    SELECT *, concat_ws(',',
        if(flag_gender_enum, 'gender_enum', NULL), if(flag_visit_type_enum, 'visit_type_enum', NULL),
        if(flag_risk_score_enum, 'risk_score_enum', NULL), if(flag_claim_status_enum, 'claim_status_enum', NULL),
        if(flag_age_range, 'age_range', NULL), if(flag_los_negative, 'los_negative', NULL),
        if(flag_billed_negative, 'billed_negative', NULL),
        if(flag_approved_exceeds_billed, 'approved_exceeds_billed', NULL),
        if(flag_approved_negative, 'approved_negative', NULL)) AS broken
    FROM _rule_flags
    WHERE dataset = 'linked'
)
