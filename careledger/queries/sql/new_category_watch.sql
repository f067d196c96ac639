SELECT field_name, text[field_name] AS unknown_value, count(*) AS log_rows, count(DISTINCT request_id) AS requests,
       count(DISTINCT client_host) AS callers, min(ts) AS first_seen, max(ts) AS last_seen
FROM (SELECT *, unnest(['department', 'city', 'insurance_provider']) AS field_name FROM _payload_fields)
CROSS JOIN _known
WHERE text[field_name] IS NOT NULL AND (text[field_name] IN known[field_name]) IS NOT TRUE
GROUP BY ALL
