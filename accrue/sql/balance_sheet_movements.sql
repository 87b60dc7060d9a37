-- Monthly balance-sheet movement by account type.
SELECT CAST(date_trunc('month', posted_date) AS DATE) AS period, account_type,
       CAST(sum(coalesce(debit, 0) - coalesce(credit, 0)) AS DECIMAL(18,2)) AS movement
FROM gl
WHERE account_type IN ('Asset', 'Liability', 'Equity') AND posted_date IS NOT NULL
GROUP BY 1, 2
