-- The book in force at each month end, from every pair of month end and policy in force that day.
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
         effective_date AS processed
  FROM dimension WHERE is_rider AND rider_billable IS NOT NULL
  UNION ALL
  SELECT d.policy_id, t.src_seq, t.txn_type, t.premium, coalesce(t.process_date, t.effective_date)
  FROM dimension d JOIN primary_txns t ON d.contract_id = t.contract_id
  WHERE NOT d.is_rider AND d.carrier = 'Northgate Mutual' AND coalesce(t.premium, 0) <> 0
  UNION ALL
  SELECT d.policy_id, t.src_seq, t.txn_type, t.premium, coalesce(t.process_date, t.effective_date)
  FROM dimension d JOIN other_txns t ON d.policy_id = t.policy_id
  WHERE NOT d.is_rider AND d.carrier <> 'Northgate Mutual'
), month_ends AS (
  SELECT CAST(last_day(m) AS DATE) AS month_end
  FROM (SELECT unnest(generate_series(date_trunc('month', min(effective_date)), max(expiry)::TIMESTAMP, INTERVAL 1 MONTH)) AS m FROM dimension)
), in_force AS (
  SELECT m.month_end, d.* FROM month_ends m JOIN dimension d ON d.effective_date <= m.month_end AND m.month_end < d.expiry
), premium AS (
  SELECT f.month_end, f.carrier, f.product, sum(coalesce(t.premium, 0)) AS premium
  FROM in_force f JOIN txns t ON t.policy_id = f.policy_id AND t.processed <= f.month_end
  GROUP BY ALL
)
SELECT f.month_end, f.carrier, f.product, count(*) AS n_policies,
       count(DISTINCT coalesce('id ' || f.customer_id, 'none')) AS n_customers,
       CAST(coalesce(any_value(p.premium), 0) AS DECIMAL(18,2)) AS premium
FROM in_force f LEFT JOIN premium p USING (month_end, carrier, product)
GROUP BY ALL
