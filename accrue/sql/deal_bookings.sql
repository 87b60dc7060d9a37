-- Monthly count and amount of unarchived new-business and renewal deals.
SELECT CAST(date_trunc('month', effective_date) AS DATE) AS period,
       CAST(count(*) FILTER (WHERE deal_type = 'newbusiness') AS BIGINT) AS new_count,
       CAST(coalesce(sum(coalesce(amount, 0)) FILTER (WHERE deal_type = 'newbusiness'), 0) AS DECIMAL(18,2)) AS new_amount,
       CAST(count(*) FILTER (WHERE deal_type = 'Renewal') AS BIGINT) AS renewal_count,
       CAST(coalesce(sum(coalesce(amount, 0)) FILTER (WHERE deal_type = 'Renewal'), 0) AS DECIMAL(18,2)) AS renewal_amount
FROM deals
WHERE effective_date IS NOT NULL AND archived = false AND deal_type IN ('newbusiness', 'Renewal')
GROUP BY 1
