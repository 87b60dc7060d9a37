-- One row per policy month of the dimension: start and end of each month of
-- cover, always counted from the original start date and clamped to month
-- end, and the months left in the year (12 - i whatever the term).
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
         false AS is_rider, contract_id, src_seq
  FROM base
  UNION ALL
  SELECT policy_id || 'ah', policy_id, label, customer_id, 'Rider Carrier', 'A&H',
         billing_type, status, contract_type, effective_date, expiry, term_months, cohort_month,
         true, contract_id, src_seq
  FROM base WHERE contains(product_line, 'A&H')
), months AS (
  SELECT policy_id, effective_date, unnest(generate_series(0, term_months - 1)) AS i
  FROM dimension
  WHERE effective_date IS NOT NULL AND term_months IS NOT NULL AND term_months >= 1
)
SELECT policy_id, CAST(i AS INTEGER) AS period_no,
       CAST(effective_date + to_months(CAST(i AS INTEGER)) AS DATE) AS period_start,
       CAST(effective_date + to_months(CAST(i + 1 AS INTEGER)) - INTERVAL 1 DAY AS DATE) AS period_end,
       CAST(12 - i AS INTEGER) AS remaining
FROM months
