SELECT * FROM (VALUES
    ('A', 'risk_score', 'Low', false), ('A', 'risk_score', 'Medium', false), ('A', 'risk_score', 'High', true),
    ('B', 'claim_status', 'Paid', false), ('B', 'claim_status', 'Pending', false),
    ('B', 'claim_status', 'Rejected', true)
) AS classes(model, target_name, class_name, is_costly)
