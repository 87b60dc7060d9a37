-- Values outside the closed code lists, with their row counts: carrier
-- transaction codes, payment plans (null included), lead stages, and null
-- premiums of both feeds.
WITH codes(code) AS (
  -- every raw transaction code the normalisation table knows, plus REWRITE and blank
  VALUES ('REGISTER'), ('SF'), ('REINSTATE'), ('ENDORSEMENT'), ('RATE PROVISIONAL'),
         ('RATE NON - PROVISIONAL'), ('AUDIT - EXPIRATION'), ('AUDIT - CANCELLATION'), ('AUDIT - REVISE'),
         ('NEGATE AUDIT'), ('AUDIT - CORRECTIION'), ('CANCEL PRO RATA'), ('CANCEL - MIDTERM'),
         ('CANCEL - FLAT'), ('REPLACE BINDER'), ('REWRITE'), ('')
), stages(stage) AS (
  -- lead stages that leave the funnel, then the stages of each funnel step
  VALUES ('Sales Filter - Tech No xMod'), ('Sales Filter - No class code'), ('UW Filter - Temporary Hold'),
         ('Sales Filter - No phone number'), ('Sales Filter - Temporary Hold'), ('No phone number'),
         ('Contact Information Needed'), ('UW Filter - State Decline'),
         ('New'), ('Effective Date Pending'),
         ('Effective Date Passed'), ('Approaching'), ('Lead DM Identified'), ('Sales Filter - Temporarily Closed'),
         ('Sales Filter - Business Closed'), ('Temporarily Closed'), ('Connected'), ('Lost'),
         ('Lead DM Reached'), ('Lead DM Information Requested'), ('Lead DM Requested Information'),
         ('Engaged - DM Reached'),
         ('Application Started'), ('Application Loss Runs Promised'), ('Application Payroll Bookkeeper Provided'),
         ('Application Loss Runs Sent'), ('UW Filter - UW Decline'),
         ('Application Submitted'), ('Won')
)
SELECT 'primary_txns' AS source, 'txn_type' AS "column", txn_type AS value, count(*) AS n
FROM primary_txns WHERE txn_type IS NOT NULL AND txn_type NOT IN (SELECT code FROM codes) GROUP BY txn_type
UNION ALL
SELECT 'other_txns', 'txn_type', txn_type, count(*)
FROM other_txns WHERE txn_type IS NOT NULL AND txn_type NOT IN (SELECT code FROM codes) GROUP BY txn_type
UNION ALL
SELECT 'policies', 'payment_plan', payment_plan, count(*)
FROM policies WHERE payment_plan IS NULL OR payment_plan NOT IN ('Annually', 'Quarterly', 'Monthly', 'Pay Go')
GROUP BY payment_plan
UNION ALL
SELECT 'leads', 'stage', stage, count(*)
FROM leads WHERE stage NOT IN (SELECT stage FROM stages) GROUP BY stage
UNION ALL
SELECT 'primary_txns', 'premium', NULL, count(*) FROM primary_txns WHERE premium IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'other_txns', 'premium', NULL, count(*) FROM other_txns WHERE premium IS NULL HAVING count(*) > 0
