-- Negated running amounts owed to each party by policy start month, over a
-- dense calendar from the first to the last month with rows.
WITH per_month AS (
  SELECT CAST(date_trunc('month', policy_effective_date) AS DATE) AS period,
         sum(coalesce(owed_customer, 0)) AS customer,
         sum(coalesce(owed_lender, 0)) AS lender,
         sum(coalesce(owed_carrier, 0)) AS carrier,
         sum(coalesce(owed_agency, 0)) AS agency
  FROM reconciliation
  WHERE policy_effective_date IS NOT NULL
  GROUP BY 1
), cal AS (
  SELECT CAST(unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH)) AS DATE) AS period
  FROM per_month
), dense AS (
  SELECT c.period,
         coalesce(m.customer, 0) AS customer, coalesce(m.lender, 0) AS lender,
         coalesce(m.carrier, 0) AS carrier, coalesce(m.agency, 0) AS agency
  FROM cal c LEFT JOIN per_month m USING (period)
), stacked AS (
  SELECT period, 'customer' AS party, customer AS amount FROM dense
  UNION ALL SELECT period, 'lender', lender FROM dense
  UNION ALL SELECT period, 'carrier', carrier FROM dense
  UNION ALL SELECT period, 'agency', agency FROM dense
)
SELECT period, party, CAST(amount AS DECIMAL(18,2)) AS amount,
       CAST(-sum(amount) OVER (PARTITION BY party ORDER BY period ROWS UNBOUNDED PRECEDING) AS DECIMAL(18,2)) AS balance
FROM stacked
