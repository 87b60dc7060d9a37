-- An estimated audit for every unverified primary contract whose booked
-- audit premium sums to exactly 0: 35% of its other premium, revenue at 18%
-- of that rounded to cents, effective at the policy start and processed a
-- year later; policy and customer from the contract's first feed row.
WITH pops AS (
SELECT policy_id, contract_id,
       CASE WHEN label IN (SELECT label FROM audits WHERE audit_status = 'Verified') THEN 'verified'
            WHEN contract_id IS NOT NULL AND status IS DISTINCT FROM 'Cancelled (Midterm)' THEN 'unverified' END AS population
FROM policies
WHERE NOT coalesce(contains(status, 'Active'), false)
  AND status IS DISTINCT FROM 'Cancelled (Rewrite)'
  AND population IS NOT NULL
), unverified AS (
  SELECT DISTINCT contract_id FROM pops WHERE population = 'unverified'
), per_contract AS (
  SELECT t.contract_id,
         sum(CASE WHEN contains(t.txn_type, 'AUDIT') THEN coalesce(t.premium, 0) ELSE 0 END) AS audit_sum,
         sum(CASE WHEN contains(t.txn_type, 'AUDIT') THEN 0 ELSE coalesce(t.premium, 0) END) AS base,
         first(t.policy_id ORDER BY t.src_seq) AS policy_id,
         first(t.customer_id ORDER BY t.src_seq) AS customer_id,
         first(t.policy_effective_date ORDER BY t.src_seq) AS start_date
  FROM primary_txns t JOIN unverified u USING (contract_id)
  GROUP BY t.contract_id
), cohorts AS (
  SELECT customer_id, CAST(date_trunc('month', min(effective_date)) AS DATE) AS cohort_month
  FROM policies WHERE status IS DISTINCT FROM 'Cancelled (Rewrite)' GROUP BY customer_id
), projected AS (
  SELECT *, CAST(base * 100 AS HUGEINT) * 35 * 18 AS x FROM per_contract
  WHERE audit_sum = 0 AND start_date IS NOT NULL
)
SELECT p.contract_id, p.policy_id, p.customer_id, 'AUDIT - MISSING' AS txn_type,
       CAST(p.base * 0.35 AS DECIMAL(24,6)) AS amount,
       CAST(CAST(sign(p.x) * (abs(p.x) // 10000 + CASE WHEN 2 * (abs(p.x) % 10000) > 10000 OR (2 * (abs(p.x) % 10000) = 10000 AND (abs(p.x) // 10000) % 2 = 1) THEN 1 ELSE 0 END) AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) AS revenue,
       p.start_date AS effective_date,
       CAST(p.start_date + INTERVAL 1 YEAR AS DATE) AS process_date,
       CAST(p.start_date + INTERVAL 1 YEAR AS DATE) AS accounting_date,
       'Audit Projection' AS movement, 'WC' AS product_bucket, c.cohort_month
FROM projected p LEFT JOIN cohorts c ON p.customer_id IS NOT DISTINCT FROM c.customer_id
