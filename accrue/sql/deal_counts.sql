-- Deals of the chosen pipelines by effective year, month and deal type.
SELECT CAST(year(effective_date) AS INTEGER) AS effective_year,
       CAST(month(effective_date) AS INTEGER) AS effective_month,
       deal_type,
       CAST(count(*) AS BIGINT) AS total
FROM deals
WHERE pipeline_id IN ('4411872', '4411873') AND effective_date IS NOT NULL
GROUP BY 1, 2, 3
