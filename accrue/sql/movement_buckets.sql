-- Movement and product buckets of every written row: opening rows of NEW
-- contracts are New, of RENEWAL contracts (or any row without a contract type)
-- Renewal, other positive rows Expansion, the rest Churn; WC when the
-- policy's line is exactly Workers' Comp, else Cross.
WITH feeds AS (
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
  SELECT contract_id, arg_max(product_line, src_seq) AS line
  FROM policies WHERE contract_id IS NOT NULL GROUP BY contract_id
), typed AS (
  SELECT n.feed, n.src_seq, n.txn_type, n.premium,
         CASE WHEN n.feed = 'primary' THEN n.row_contract_type ELSE p.contract_type END AS ctype,
         CASE WHEN n.feed = 'primary' THEN c.line ELSE p.product_line END AS line
  FROM normalized n
  LEFT JOIN by_contract c ON n.feed = 'primary' AND n.policy_key = c.contract_id
  LEFT JOIN policies p ON n.feed = 'other' AND n.policy_key = p.policy_id
)
SELECT feed, src_seq,
       CASE WHEN txn_type IN ('REGISTER', 'REINSTATE') AND ctype = 'NEW' THEN 'New'
            WHEN (txn_type IN ('REGISTER', 'REINSTATE') AND ctype = 'RENEWAL') OR ctype IS NULL THEN 'Renewal'
            WHEN coalesce(premium, 0) > 0 THEN 'Expansion'
            ELSE 'Churn' END AS movement,
       CASE WHEN line IS NOT DISTINCT FROM 'Workers'' Comp' THEN 'WC' ELSE 'Cross' END AS product_bucket
FROM typed
