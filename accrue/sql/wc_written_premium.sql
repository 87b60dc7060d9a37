-- Monthly WC written premium by transaction effective month.
SELECT CAST(date_trunc('month', effective_date) AS DATE) AS period,
       CAST(sum(CASE WHEN txn_type = 'REGISTER' THEN coalesce(premium, 0) ELSE 0 END) AS DECIMAL(18,2)) AS registered,
       CAST(sum(CASE WHEN txn_type = 'REGISTER' THEN 0 ELSE coalesce(premium, 0) END) AS DECIMAL(18,2)) AS adjustment,
       CAST(sum(coalesce(premium, 0)) AS DECIMAL(18,2)) AS final
FROM primary_txns
WHERE effective_date IS NOT NULL
GROUP BY 1
