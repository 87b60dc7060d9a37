-- Monthly general-ledger expenses by department and model line.
SELECT CAST(date_trunc('month', posted_date) AS DATE) AS period, department, model_line,
       CAST(sum(coalesce(debit, 0) - coalesce(credit, 0)) AS DECIMAL(18,2)) AS amount
FROM gl
WHERE account_type = 'Expense' AND posted_date IS NOT NULL
GROUP BY 1, 2, 3
