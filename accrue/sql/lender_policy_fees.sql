-- Finance fees written and other lender fees paid, by policy start month.
SELECT CAST(date_trunc('month', policy_effective_date) AS DATE) AS period,
       CAST(sum(coalesce(finance_fees, 0)) AS DECIMAL(18,2)) AS finance_fees,
       CAST(sum(coalesce(fees_paid, 0)) AS DECIMAL(18,2)) AS fees_paid
FROM reconciliation
WHERE policy_effective_date IS NOT NULL
GROUP BY 1
