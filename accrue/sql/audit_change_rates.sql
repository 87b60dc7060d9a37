-- Mean audit change rate of verified policies, for increases and decreases.
WITH verified AS (
  SELECT policy_id, contract_id FROM policies
  WHERE NOT coalesce(contains(status, 'Active'), false)
    AND status IS DISTINCT FROM 'Cancelled (Rewrite)'
    AND label IN (SELECT label FROM audits WHERE audit_status = 'Verified')
), sums AS (
  SELECT contract_id,
         sum(CASE WHEN contains(txn_type, 'AUDIT') THEN coalesce(premium, 0) ELSE 0 END) AS audit,
         sum(CASE WHEN coalesce(contains(txn_type, 'AUDIT'), false) THEN 0 ELSE coalesce(premium, 0) END) AS base
  FROM primary_txns WHERE contract_id IS NOT NULL GROUP BY contract_id
), rates AS (
  SELECT CASE WHEN audit > 0 THEN 'increase' ELSE 'decrease' END AS direction,
         CAST(audit AS DOUBLE) / CAST(base AS DOUBLE) AS rate
  FROM verified JOIN sums USING (contract_id)
  WHERE base <> 0
), directions AS (
  SELECT 'increase' AS direction UNION ALL SELECT 'decrease'
)
SELECT d.direction, CAST(count(r.rate) AS BIGINT) AS n_policies, CAST(avg(r.rate) AS DOUBLE) AS mean_rate
FROM directions d LEFT JOIN rates r USING (direction)
GROUP BY d.direction
