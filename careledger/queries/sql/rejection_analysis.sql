WITH rates AS (
    SELECT dimension, dimension_value, count(*) AS claims, count_if(is_rejected)::BIGINT AS rejected,
           round(avg(100 * is_rejected::INT)::DECIMAL(38,10), 1)::DOUBLE AS rejection_rate_pct
    FROM _spine_dimensions
    GROUP BY ALL
), worst AS (
    SELECT dimension, dimension_value,
           (row_number() OVER (ORDER BY rejection_rate_pct DESC, dimension, dimension_value))::INTEGER AS top_rank
    FROM rates
    WHERE dimension NOT IN ('age_band', 'gender', 'chronic_flag')
    QUALIFY top_rank <= 15
)
SELECT * FROM rates LEFT JOIN worst USING (dimension, dimension_value)
