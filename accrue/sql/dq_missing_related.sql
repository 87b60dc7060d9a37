-- Non-fatal gaps: cancelled policies (rewrites aside) with no cancel row in
-- their feed, dimension rows with no written rows, and unverified contracts
-- due an audit projection whose first feed row has no policy start date.
WITH pc AS (
  SELECT contract_id, arg_min(process_date, src_seq) AS cancel_process
  FROM primary_txns
  WHERE contract_id IS NOT NULL AND txn_type IN ('CANCEL PRO RATA', 'CANCEL - FLAT', 'CANCEL - MIDTERM')
  GROUP BY contract_id
), oc AS (
  SELECT policy_id, arg_min(process_date, src_seq) AS cancel_process
  FROM other_txns
  WHERE policy_id IS NOT NULL AND txn_type IN ('CANCEL PRO RATA', 'CANCEL - FLAT', 'CANCEL - MIDTERM')
  GROUP BY policy_id
), j AS (
  SELECT p.policy_id, p.effective_date, p.expiration_date,
         coalesce(contains(p.status, 'Cancelled'), false) AS cancelled,
         CASE WHEN p.carrier = 'Northgate Mutual' THEN pc.contract_id IS NOT NULL
              ELSE oc.policy_id IS NOT NULL END AS has_row,
         CASE WHEN p.carrier = 'Northgate Mutual' THEN pc.cancel_process ELSE oc.cancel_process END AS cancel_process
  FROM policies p
  LEFT JOIN pc ON p.carrier = 'Northgate Mutual' AND p.contract_id = pc.contract_id
  LEFT JOIN oc ON p.carrier <> 'Northgate Mutual' AND p.policy_id = oc.policy_id
), terms AS (
SELECT policy_id,
       CASE WHEN cancelled AND has_row THEN cancel_process ELSE expiration_date END AS expiry,
       CAST(CASE WHEN effective_date IS NULL OR expiry IS NULL THEN NULL
                 ELSE greatest(1, 12 * (year(expiry) - year(effective_date)) + month(expiry) - month(effective_date)) END
            AS INTEGER) AS term_months,
       cancelled AND has_row AS cancel_found
FROM j
), cohorts AS (
  SELECT customer_id, CAST(date_trunc('month', min(effective_date)) AS DATE) AS cohort_month
  FROM policies WHERE status IS DISTINCT FROM 'Cancelled (Rewrite)' GROUP BY customer_id
), base AS (
  SELECT p.*, t.expiry, t.term_months, c.cohort_month,
         CASE WHEN p.label IN (SELECT label FROM loans WHERE label IS NOT NULL) THEN 'Financed'
              WHEN p.carrier = 'Northgate Mutual' THEN 'Agency'
              ELSE 'Direct' END AS billing_type
  FROM policies p
  JOIN terms t USING (policy_id)
  LEFT JOIN cohorts c ON p.customer_id IS NOT DISTINCT FROM c.customer_id
  WHERE p.status NOT IN ('Cancelled (Rewrite)', 'Cancelled (Flat)')
), dimension AS (
  SELECT policy_id, policy_id AS parent_policy_id, label, customer_id, carrier,
         CASE WHEN contains(product_line, 'A&H') THEN 'Workers'' Comp' ELSE product_line END AS product,
         billing_type, status, contract_type, effective_date, expiry, term_months, cohort_month,
         false AS is_rider, contract_id, src_seq, rider_billable, other_commission
  FROM base
  UNION ALL
  SELECT policy_id || 'ah', policy_id, label, customer_id, 'Rider Carrier', 'A&H',
         billing_type, status, contract_type, effective_date, expiry, term_months, cohort_month,
         true, contract_id, src_seq, rider_billable, other_commission
  FROM base WHERE contains(product_line, 'A&H')
), txns AS (
  SELECT policy_id, src_seq, 'REGISTER' AS txn_type, CAST(rider_billable AS DECIMAL(18,2)) AS premium,
         effective_date AS process_date
  FROM dimension WHERE is_rider AND rider_billable IS NOT NULL
  UNION ALL
  SELECT d.policy_id, t.src_seq, t.txn_type, t.premium, t.process_date
  FROM dimension d JOIN primary_txns t ON d.contract_id = t.contract_id
  WHERE NOT d.is_rider AND d.carrier = 'Northgate Mutual' AND coalesce(t.premium, 0) <> 0
  UNION ALL
  SELECT d.policy_id, t.src_seq, t.txn_type, t.premium, t.process_date
  FROM dimension d JOIN other_txns t ON d.policy_id = t.policy_id
  WHERE NOT d.is_rider AND d.carrier <> 'Northgate Mutual'
), totals AS (
  SELECT policy_id, sum(coalesce(premium, 0)) AS total_premium, count(*) AS n_rows FROM txns GROUP BY policy_id
), commissions AS (
  SELECT contract_id, sum(coalesce(commission, 0)) AS commission FROM rating GROUP BY contract_id
), rider_cents AS (
  SELECT policy_id, CAST(rider_billable * 100 AS HUGEINT) * 18 AS x FROM dimension WHERE is_rider
), targets AS (
  SELECT d.policy_id, CAST(t.total_premium AS DECIMAL(18,2)) AS total_premium,
         CAST(CASE WHEN d.is_rider THEN CAST(sign(r.x) * (abs(r.x) // 100 + CASE WHEN 2 * (abs(r.x) % 100) > 100 OR (2 * (abs(r.x) % 100) = 100 AND (abs(r.x) // 100) % 2 = 1) THEN 1 ELSE 0 END) AS DECIMAL(38,0)) / 100
                   WHEN d.carrier = 'Northgate Mutual' THEN coalesce(c.commission, 0)
                   ELSE coalesce(d.other_commission, 0) END AS DECIMAL(18,2)) AS revenue_target,
         CAST(t.n_rows AS BIGINT) AS n_rows
  FROM dimension d
  JOIN totals t USING (policy_id)
  LEFT JOIN commissions c ON d.contract_id = c.contract_id
  LEFT JOIN rider_cents r ON d.policy_id = r.policy_id
), pops AS (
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
)
SELECT DISTINCT 'no_cancel_row' AS issue, p.policy_id AS key_value
FROM policies p JOIN terms t USING (policy_id)
WHERE contains(p.status, 'Cancelled') AND p.status <> 'Cancelled (Rewrite)' AND NOT t.cancel_found
UNION
SELECT 'no_transactions', policy_id FROM dimension WHERE policy_id NOT IN (SELECT policy_id FROM targets)
UNION
SELECT 'no_start_date', contract_id FROM per_contract WHERE audit_sum = 0 AND start_date IS NULL
