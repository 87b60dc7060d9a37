-- Finished policies with a verified audit, and unverified ones with a contract
-- that were not cancelled midterm.
SELECT policy_id, contract_id,
       CASE WHEN label IN (SELECT label FROM audits WHERE audit_status = 'Verified') THEN 'verified'
            WHEN contract_id IS NOT NULL AND status IS DISTINCT FROM 'Cancelled (Midterm)' THEN 'unverified' END AS population
FROM policies
WHERE NOT coalesce(contains(status, 'Active'), false)
  AND status IS DISTINCT FROM 'Cancelled (Rewrite)'
  AND population IS NOT NULL
