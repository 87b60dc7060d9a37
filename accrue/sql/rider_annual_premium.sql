-- Annual rider premium per label: most common installment snapped to 5.10 a
-- head (smallest on ties), scaled by the payment plan.
WITH pay AS (
  SELECT split_part(labels, '||', 1) AS label,
         CAST(rider_paid * 100 AS HUGEINT) AS paid,
         abs(paid) // 510 AS q, abs(paid) % 510 AS r,
         sign(paid) * (q + CASE WHEN 2 * r > 510 OR (2 * r = 510 AND q % 2 = 1) THEN 1 ELSE 0 END) AS heads,
         CAST(heads * 510 AS DECIMAL(18,0)) / 100 AS installment
  FROM payments
  WHERE coverage_start IS NOT NULL
), snapped AS (
  SELECT label, CAST(installment AS DECIMAL(18,2)) AS installment
  FROM pay
  WHERE NOT coalesce(contains(label, 'ERROR'), false) AND installment > 0
), counted AS (
  SELECT label, installment, count(*) AS n FROM snapped GROUP BY 1, 2
), modal AS (
  SELECT label, arg_max(installment, n * 1000000000000 - CAST(installment * 100 AS BIGINT)) AS installment
  FROM counted GROUP BY label
), pol AS (
  SELECT label, arg_max(policy_id, src_seq) AS policy_id, arg_max(contract_id, src_seq) AS contract_id,
         arg_max(status, src_seq) AS status, arg_max(payment_plan, src_seq) AS payment_plan
  FROM policies WHERE label IS NOT NULL GROUP BY label
)
SELECT m.label, p.policy_id, p.contract_id, p.status, p.payment_plan,
       CASE WHEN length(string_split(m.label, '- ')[-1]) = 8
            THEN try_strptime(substr(string_split(m.label, '- ')[-1], 1, 6) || '20' || substr(string_split(m.label, '- ')[-1], 7, 2), '%m/%d/%Y')::DATE END AS start_date,
       m.installment,
       CAST(m.installment * CASE p.payment_plan WHEN 'Annually' THEN 1 WHEN 'Quarterly' THEN 4
                                                WHEN 'Monthly' THEN 12 WHEN 'Pay Go' THEN 12 END AS DECIMAL(18,2)) AS annual_premium
FROM modal m JOIN pol p USING (label)
WHERE NOT coalesce(contains(p.status, 'Flat'), false)
  AND NOT coalesce(contains(p.status, 'Rewrite'), false)
  AND p.payment_plan IN ('Annually', 'Quarterly', 'Monthly', 'Pay Go')
