-- Monthly total final premium (WC written plus rider written), the number of
-- primary REGISTER rows by effective month, and their ratio (0 without
-- registers); one row per month present in either premium series.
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
), annual AS (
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
), anchors AS (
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
), joined AS (
  SELECT a.start_date, a.annual_premium, n.cancel_date,
         CAST(date_diff('day', a.start_date, n.cancel_date) AS HUGEINT) * CAST(a.annual_premium * 100 AS HUGEINT) AS x
  FROM annual a LEFT JOIN anchors n ON a.contract_id = n.contract_id
  WHERE a.start_date IS NOT NULL
), rows AS (
  SELECT start_date, annual_premium,
         CASE WHEN cancel_date IS NULL THEN CAST(annual_premium * 100 AS HUGEINT)
              ELSE sign(x) * (abs(x) // 365 + CASE WHEN 2 * (abs(x) % 365) > 365
                                                     OR (2 * (abs(x) % 365) = 365 AND (abs(x) // 365) % 2 = 1)
                                                   THEN 1 ELSE 0 END)
         END AS final_cents
  FROM joined
), rider_written AS (
SELECT CAST(date_trunc('month', start_date) AS DATE) AS period,
       CAST(sum(annual_premium) AS DECIMAL(18,2)) AS registered,
       CAST(sum(CAST(final_cents AS DECIMAL(38,0)) / 100 - annual_premium) AS DECIMAL(18,2)) AS adjustment,
       CAST(sum(CAST(final_cents AS DECIMAL(38,0)) / 100) AS DECIMAL(18,2)) AS final
FROM rows
GROUP BY 1
), wc AS (
  SELECT CAST(date_trunc('month', effective_date) AS DATE) AS period,
         sum(coalesce(premium, 0)) AS wc_final,
         count(*) FILTER (WHERE txn_type = 'REGISTER') AS register_count
  FROM primary_txns
  WHERE effective_date IS NOT NULL
  GROUP BY 1
), both_sides AS (
  SELECT period, coalesce(wc_final, 0) + coalesce(r.final, 0) AS total_final, coalesce(register_count, 0) AS register_count
  FROM wc FULL OUTER JOIN rider_written r USING (period)
)
SELECT period, CAST(total_final AS DECIMAL(18,2)) AS total_final, CAST(register_count AS BIGINT) AS register_count,
       CASE WHEN register_count = 0 THEN 0.0 ELSE CAST(total_final AS DOUBLE) / register_count END AS average_premium
FROM both_sides
