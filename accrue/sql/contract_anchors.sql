-- Register and cancel effective dates of primary contracts with exactly one
-- register and at most one cancel.
SELECT contract_id, register_date, cancel_date
FROM (
  SELECT contract_id,
         count(*) FILTER (WHERE contains(txn_type, 'REGISTER')) AS n_registers,
         count(*) FILTER (WHERE txn_type IN ('CANCEL PRO RATA', 'CANCEL - FLAT')) AS n_cancels,
         max(effective_date) FILTER (WHERE contains(txn_type, 'REGISTER')) AS register_date,
         max(effective_date) FILTER (WHERE txn_type IN ('CANCEL PRO RATA', 'CANCEL - FLAT')) AS cancel_date
  FROM primary_txns
  WHERE contract_id IS NOT NULL
  GROUP BY contract_id
)
WHERE n_registers = 1 AND n_cancels <= 1
