-- Active if any non-rewrite policy of the customer is active, else Cancelled.
SELECT customer_id,
       CASE WHEN n_active > 0 THEN 'Active' ELSE 'Cancelled' END AS status,
       CAST(n_active AS BIGINT) AS n_active
FROM (
  SELECT customer_id,
         count(*) FILTER (WHERE status IN ('Active (New)', 'Active (Renewed)')) AS n_active
  FROM policies
  WHERE status IS DISTINCT FROM 'Cancelled (Rewrite)'
  GROUP BY customer_id
)
