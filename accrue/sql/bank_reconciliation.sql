WITH days AS (
    SELECT account, balance_date, max(closing_balance) AS closing_balance
    FROM balances
    GROUP BY account, balance_date
    HAVING count(*) = 1 AND max(closing_balance) IS NOT NULL
),
spans AS (
    SELECT
        *,
        lag(closing_balance) OVER earlier AS opening_balance,
        lag(balance_date) OVER earlier AS opening_date
    FROM days
    WINDOW earlier AS (PARTITION BY account ORDER BY balance_date)
),
moved AS (
    SELECT s.account, s.balance_date, sum(c.amount) AS movement
    FROM spans s JOIN cash c
        ON c.account = s.account AND c.txn_date > s.opening_date AND c.txn_date <= s.balance_date
    GROUP BY ALL
)
SELECT
    s.account,
    s.balance_date,
    s.opening_balance,
    CASE WHEN s.opening_date IS NOT NULL THEN CAST(coalesce(m.movement, 0) AS DECIMAL(18, 2)) END AS movement,
    s.closing_balance,
    CAST(s.closing_balance - s.opening_balance - coalesce(m.movement, 0) AS DECIMAL(18, 2)) AS gap
FROM spans s LEFT JOIN moved m ON m.account = s.account AND m.balance_date = s.balance_date
