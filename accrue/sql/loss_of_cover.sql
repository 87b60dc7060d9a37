-- Gaps in customers' cover: a covered day without cover the day before, after earlier cover has ended.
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
), spans AS (
  SELECT p.customer_id, p.effective_date AS start_date, t.expiry
  FROM policies p JOIN terms t USING (policy_id)
  WHERE p.status <> 'Cancelled (Flat)' AND p.customer_id IS NOT NULL AND p.effective_date < t.expiry
), ends AS (  -- days on which cover ends and no other policy goes on
  SELECT DISTINCT a.customer_id, a.expiry AS cover_end
  FROM spans a
  WHERE NOT EXISTS (SELECT 1 FROM spans b WHERE b.customer_id = a.customer_id AND b.start_date <= a.expiry AND b.expiry > a.expiry)
)
SELECT e.customer_id, e.cover_end, min(s.start_date) AS next_start,
       CAST(date_diff('day', e.cover_end, min(s.start_date)) AS INTEGER) AS gap_days
FROM ends e JOIN spans s ON s.customer_id = e.customer_id AND s.start_date > e.cover_end
GROUP BY e.customer_id, e.cover_end
