-- Per customer: the first opening row (REGISTER or REINSTATE) as BIND and the
-- last midterm or flat cancel as CANCEL, ordered by effective date, then
-- landing order, over written rows of policies kept by the dimension.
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
), feeds AS (
  SELECT 'primary' AS feed, src_seq, contract_id AS policy_key, txn_type AS raw_type, premium,
         effective_date, process_date, contract_type AS row_contract_type
  FROM primary_txns
  UNION ALL
  SELECT 'other', src_seq, policy_id, txn_type, premium, effective_date, process_date, NULL
  FROM other_txns
), step1 AS (
  SELECT *, CASE WHEN raw_type = 'REWRITE' THEN 'REGISTER' ELSE raw_type END AS t FROM feeds
), firsts AS (
  SELECT feed, policy_key, min((effective_date, src_seq)) AS first_reg
  FROM step1 WHERE t = 'REGISTER' GROUP BY feed, policy_key
), step2 AS (
  SELECT s.*,
         CASE WHEN s.t = 'REGISTER' AND (s.effective_date, s.src_seq) <> f.first_reg THEN 'ENDORSEMENT'
              ELSE s.t END AS t2
  FROM step1 s LEFT JOIN firsts f ON s.feed = f.feed AND s.policy_key IS NOT DISTINCT FROM f.policy_key
), mapped AS (
  SELECT *,
         CASE WHEN t2 IS NULL OR t2 = '' THEN 'EMPTY'
              WHEN t2 IN ('REGISTER', 'SF', 'REINSTATE') THEN t2
              WHEN t2 IN ('ENDORSEMENT', 'RATE PROVISIONAL', 'RATE NON - PROVISIONAL') THEN 'ENDORSEMENT'
              WHEN t2 IN ('AUDIT - EXPIRATION', 'AUDIT - CANCELLATION', 'AUDIT - REVISE', 'NEGATE AUDIT',
                          'AUDIT - CORRECTIION') THEN 'AUDIT'
              WHEN t2 IN ('CANCEL PRO RATA', 'CANCEL - MIDTERM') THEN 'MIDTERM CANCEL'
              WHEN t2 = 'CANCEL - FLAT' THEN 'FLAT CANCEL'
              WHEN t2 = 'REPLACE BINDER' THEN 'REINSTATE'
         END AS txn_type
  FROM step2
), normalized AS (
  SELECT feed, src_seq, policy_key, raw_type, txn_type, premium, effective_date, row_contract_type,
         coalesce(process_date, effective_date) AS process_date
  FROM mapped WHERE txn_type IS NOT NULL
), by_contract AS (
  SELECT contract_id, arg_max(customer_id, src_seq) AS customer_id
  FROM dimension WHERE NOT is_rider AND carrier = 'Northgate Mutual' AND contract_id IS NOT NULL
  GROUP BY contract_id
), rows_ AS (
  SELECT c.customer_id, n.txn_type, n.effective_date, n.src_seq
  FROM normalized n JOIN by_contract c ON n.feed = 'primary' AND n.policy_key = c.contract_id
  UNION ALL
  SELECT d.customer_id, n.txn_type, n.effective_date, n.src_seq
  FROM normalized n
  JOIN dimension d ON n.feed = 'other' AND n.policy_key = d.policy_id
                  AND NOT d.is_rider AND d.carrier <> 'Northgate Mutual'
)
SELECT customer_id, 'BIND' AS event,
       arg_min(txn_type, (effective_date, src_seq, txn_type)) AS sub_type,
       arg_min(effective_date, (effective_date, src_seq, txn_type)) AS event_date,
       arg_min(src_seq, (effective_date, src_seq, txn_type)) AS src_seq
FROM rows_ WHERE txn_type IN ('REGISTER', 'REINSTATE') GROUP BY customer_id
UNION ALL
SELECT customer_id, 'CANCEL',
       arg_max(txn_type, (effective_date, src_seq, txn_type)),
       arg_max(effective_date, (effective_date, src_seq, txn_type)),
       arg_max(src_seq, (effective_date, src_seq, txn_type))
FROM rows_ WHERE txn_type IN ('MIDTERM CANCEL', 'FLAT CANCEL') GROUP BY customer_id
