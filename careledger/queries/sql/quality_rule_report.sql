WITH counted AS (
    SELECT dataset, flag[6:] AS rule_name, count(*) FILTER (broken) AS flagged, count(*) AS records_total
    FROM _rule_flags UNPIVOT (broken FOR flag IN (COLUMNS('^flag_')))
    WHERE dataset <> 'linked'
    GROUP BY ALL
)
SELECT dataset, rule_name,
       CASE WHEN regexp_matches(rule_name, 'floor|^pending|^rejected_with_payment') THEN 'INFO'
            WHEN regexp_matches(rule_name, 'department|city|provider|payment_days|before') THEN 'WARN'
            ELSE 'ERROR' END AS severity,
       dataset IN ('spine', CASE WHEN rule_name LIKE '%before%' THEN 'spine'
                                 WHEN regexp_matches(rule_name, '^(gender|city|provider|age)') THEN 'raw_patients'
                                 WHEN regexp_matches(rule_name, '^(visit_type|risk|department|los)') THEN 'raw_visits'
                                 ELSE 'raw_billing' END) AS applicable,
       if(applicable, flagged, NULL) AS records_flagged, records_total,
       round((100 * records_flagged / records_total)::DECIMAL(38,10), 3)::DOUBLE AS pct_flagged
FROM counted
