-- Each customer's earliest policy start (rewrites excluded) and its month.
SELECT customer_id,
       min(effective_date) AS first_effective,
       CAST(date_trunc('month', min(effective_date)) AS DATE) AS cohort_month,
       CAST(count(*) AS BIGINT) AS n_policies
FROM policies
WHERE status IS DISTINCT FROM 'Cancelled (Rewrite)'
GROUP BY customer_id
