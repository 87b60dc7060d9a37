WITH paid AS (
    SELECT
        split_part(labels, '||', 1) AS label,
        rider_paid,
        -- whole heads at 5.10 each, halves to the even number
        CAST(round_even(CAST(rider_paid AS DOUBLE) * 100 / 510, 0) AS BIGINT) * 510 AS unit_cents
    FROM payments
    WHERE coverage_start IS NOT NULL AND rider_paid IS NOT NULL
),
kept AS (SELECT * FROM paid WHERE unit_cents > 0 AND NOT contains(label, 'ERROR')),
counts AS (SELECT label, unit_cents, count(*) AS n FROM kept GROUP BY ALL),
common AS (
    SELECT label, unit_cents FROM counts
    QUALIFY row_number() OVER (PARTITION BY label ORDER BY n DESC, unit_cents) = 1
),
totals AS (SELECT label, count(*) AS n_payments, sum(rider_paid) AS paid FROM kept GROUP BY label)
SELECT
    t.label,
    p.policy_id,
    CASE WHEN p.policy_id IS NULL THEN 'no policy' ELSE 'unknown plan' END AS reason,
    p.payment_plan,
    CAST(c.unit_cents / 100 AS DECIMAL(18, 2)) AS installment,
    t.n_payments,
    CAST(t.paid AS DECIMAL(18, 2)) AS paid
FROM totals t
JOIN common c ON c.label = t.label
LEFT JOIN policies p ON p.label = t.label
WHERE p.policy_id IS NULL
    OR (
        NOT contains(p.status, 'Flat') AND NOT contains(p.status, 'Rewrite')
        AND (p.payment_plan IS NULL OR p.payment_plan NOT IN ('Annually', 'Quarterly', 'Monthly', 'Pay Go'))
    )
