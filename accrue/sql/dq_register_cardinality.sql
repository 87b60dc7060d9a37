-- Primary contracts without exactly one register, or with more than one cancel.
SELECT contract_id, CAST(n_registers AS BIGINT) AS n_registers, CAST(n_cancels AS BIGINT) AS n_cancels
FROM (
  SELECT contract_id,
         count(*) FILTER (WHERE contains(txn_type, 'REGISTER')) AS n_registers,
         count(*) FILTER (WHERE txn_type IN ('CANCEL PRO RATA', 'CANCEL - FLAT')) AS n_cancels
  FROM primary_txns
  WHERE contract_id IS NOT NULL
  GROUP BY contract_id
)
WHERE n_registers <> 1 OR n_cancels > 1
