-- Each carrier transaction with a known code once, however often it was sent.
SELECT 'primary' AS feed, min(src_seq) AS src_seq, contract_id AS policy_key, txn_type, premium, effective_date, process_date, count(*) AS copies
FROM primary_txns
WHERE txn_type IS NULL OR txn_type IN ('REGISTER', 'SF', 'REINSTATE', 'ENDORSEMENT', 'RATE PROVISIONAL', 'RATE NON - PROVISIONAL', 'AUDIT - EXPIRATION',
    'AUDIT - CANCELLATION', 'AUDIT - REVISE', 'NEGATE AUDIT', 'AUDIT - CORRECTIION', 'CANCEL PRO RATA', 'CANCEL - MIDTERM',
    'CANCEL - FLAT', 'REPLACE BINDER', 'REWRITE', '')
GROUP BY contract_id, txn_type, premium, effective_date, process_date, policy_effective_date, policy_id, customer_id, contract_type
UNION ALL
SELECT 'other', min(src_seq), policy_id, txn_type, premium, effective_date, process_date, count(*)
FROM other_txns
WHERE txn_type IS NULL OR txn_type IN ('REGISTER', 'SF', 'REINSTATE', 'ENDORSEMENT', 'RATE PROVISIONAL', 'RATE NON - PROVISIONAL', 'AUDIT - EXPIRATION',
    'AUDIT - CANCELLATION', 'AUDIT - REVISE', 'NEGATE AUDIT', 'AUDIT - CORRECTIION', 'CANCEL PRO RATA', 'CANCEL - MIDTERM',
    'CANCEL - FLAT', 'REPLACE BINDER', 'REWRITE', '')
GROUP BY policy_id, txn_type, premium, effective_date, process_date
