-- Finance fees amortised straight-line over twelve months from the start month.
WITH fees AS (
  SELECT CAST(date_trunc('month', policy_effective_date) AS DATE) AS start_month,
         CAST(finance_fees * 100 AS HUGEINT) AS fee,
         abs(fee) // 12 AS q, abs(fee) % 12 AS r,
         sign(fee) * (q + CASE WHEN 2 * r > 12 OR (2 * r = 12 AND q % 2 = 1) THEN 1 ELSE 0 END) AS monthly
  FROM reconciliation
  WHERE policy_effective_date IS NOT NULL AND finance_fees IS NOT NULL
), months AS (
  SELECT start_month, fee, monthly, unnest(generate_series(0, 11)) AS k FROM fees
)
SELECT CAST(start_month + to_months(CAST(k AS INTEGER)) AS DATE) AS period,
       CAST(sum(CASE WHEN k < 11 THEN monthly ELSE fee - 11 * monthly END) / 100.0 AS DECIMAL(18,2)) AS amortized
FROM months
GROUP BY 1
