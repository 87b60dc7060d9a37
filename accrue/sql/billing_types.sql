-- Financed when a loan carries the policy's label, else Agency for the primary
-- carrier, else Direct.
SELECT p.policy_id,
       CASE WHEN p.label IN (SELECT label FROM loans WHERE label IS NOT NULL) THEN 'Financed'
            WHEN p.carrier = 'Northgate Mutual' THEN 'Agency'
            ELSE 'Direct' END AS billing_type
FROM policies p
