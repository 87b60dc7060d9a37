-- Both carrier feeds with canonical transaction types: rewrites count as
-- registers, every register after a key's earliest (by effective date, then
-- landing order) becomes an endorsement, then exact codes map; rows with a
-- code outside the table are left out.
WITH feeds AS (
  SELECT 'primary' AS feed, src_seq, contract_id AS policy_key, txn_type AS raw_type, premium,
         effective_date, process_date
  FROM primary_txns
  UNION ALL
  SELECT 'other', src_seq, policy_id, txn_type, premium, effective_date, process_date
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
)
SELECT feed, src_seq, policy_key, raw_type, txn_type, premium, effective_date,
       coalesce(process_date, effective_date) AS process_date,
       CASE WHEN txn_type = 'REGISTER' THEN effective_date ELSE coalesce(process_date, effective_date) END
         AS accounting_date
FROM mapped
WHERE txn_type IS NOT NULL
