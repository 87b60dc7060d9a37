SELECT effective_year, effective_month, class_code, CAST(sum(total) AS BIGINT) AS total
FROM lead_counts
WHERE effective_year IS NOT NULL AND effective_month IS NOT NULL AND class_code IS NOT NULL
GROUP BY ALL
