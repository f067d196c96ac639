-- Every cell of the extract, with the value it has as a date and as a number.
WITH stacked AS (
    SELECT 'patients' AS source_table, *
    FROM raw_patients UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE line_no)))
    UNION ALL
    SELECT 'visits', * FROM raw_visits UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE line_no)))
    UNION ALL
    SELECT 'billing', * FROM raw_billing UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE line_no)))
), read AS (
    SELECT *, if(trim(raw, ' ') = '' OR raw = 'NaN', NULL, raw) AS present,
           if(regexp_full_match(raw, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'),
              try_cast(trim(raw) AS DECIMAL(38,15)), NULL) AS number
    FROM stacked
)
SELECT source_table, line_no, column_name, present,
       CASE WHEN column_name LIKE '%date'
                THEN if(regexp_full_match(raw, '\d{4}-\d\d?-\d\d?'), try_cast(raw AS DATE), NULL)::VARCHAR
            WHEN column_name LIKE '%id' THEN try_cast(trunc(number) AS BIGINT)::VARCHAR
            WHEN column_name IN ('age', 'chronic_flag') THEN try_cast(trunc(number) AS INTEGER)::VARCHAR
            WHEN column_name LIKE '%amount' THEN try_cast(round(number, 2) AS DECIMAL(12,2))::VARCHAR
            WHEN column_name IN ('length_of_stay_hours', 'payment_days')
                THEN try_cast(round(number, 2) AS DECIMAL(6,2))::VARCHAR
            ELSE present END AS parsed
FROM read
