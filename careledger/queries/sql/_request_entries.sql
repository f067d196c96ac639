-- One row per distinct well-formed request and top-level key.
SELECT request_id, model, entry.key AS field_name, entry.type AS kind, entry.value ->> '$' AS text,
       CASE WHEN kind = 'BOOLEAN' AND field_name = 'chronic_flag' THEN (text = 'true')::DOUBLE
            WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN try_cast(text AS DOUBLE)
       END AS number
FROM (SELECT DISTINCT request_id, model, try_cast(request_body AS JSON) AS body FROM scoring_requests),
     json_each(if(json_type(body) = 'OBJECT', body, '{}')) AS entry
