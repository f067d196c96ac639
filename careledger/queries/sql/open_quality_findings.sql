SELECT (row_number() OVER (
           ORDER BY list_position(['ERROR', 'WARN', 'INFO'], severity), records_flagged DESC, check_name
       ))::INTEGER AS urgency, *
FROM data_quality_checks
WHERE records_flagged > 0
