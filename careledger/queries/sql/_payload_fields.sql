-- The text and number fields of each logged payload.
SELECT id, ts, request_id, model, client_host,
       map(list(entry.key) FILTER (entry.type = 'VARCHAR'), list(entry.value ->> '$') FILTER (entry.type = 'VARCHAR'))
           AS text,
       map(list(entry.key) FILTER (entry.key IS NOT NULL),
           list(CASE WHEN entry.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN try_cast(entry.value AS DOUBLE)
                     WHEN entry.type = 'BOOLEAN' AND entry.key = 'chronic_flag'
                         THEN (entry.value::VARCHAR = 'true')::DOUBLE
                END) FILTER (entry.key IS NOT NULL)) AS number
FROM (SELECT id AS log_id, * EXCLUDE (id) FROM prediction_log WHERE request_payload IS NOT NULL) AS log(id)
LEFT JOIN LATERAL (SELECT key, type, value FROM json_each(request_payload)) AS entry ON true
GROUP BY id, ts, request_id, model, client_host
