-- Leads by effective month, created month and funnel step, after recovering
-- the stage of lost leads; dropped and unknown stages are left out.
WITH last_ AS (
  SELECT lead_id, arg_max(previous_stage, src_seq) AS previous_stage
  FROM lead_history GROUP BY lead_id
), staged AS (
  SELECT l.lead_id, l.effective_date, l.created_at,
         CASE WHEN l.stage <> 'Lost' THEN l.stage
              WHEN h.previous_stage IS NULL OR h.previous_stage = 'Won' THEN 'Lost'
              WHEN h.previous_stage = 'New' THEN 'Connected'
              ELSE h.previous_stage END AS stage
  FROM leads l LEFT JOIN last_ h USING (lead_id)
  WHERE l.effective_date IS NOT NULL
), stepped AS (
  SELECT *, CASE
    WHEN stage IN ('New', 'Effective Date Pending') THEN 'Leads'
    WHEN stage IN ('Effective Date Passed', 'Approaching', 'Lead DM Identified', 'Sales Filter - Temporarily Closed',
                   'Sales Filter - Business Closed', 'Temporarily Closed', 'Connected', 'Lost') THEN 'Connected'
    WHEN stage IN ('Lead DM Reached', 'Lead DM Information Requested', 'Lead DM Requested Information',
                   'Engaged - DM Reached') THEN 'DM Reached'
    WHEN stage IN ('Application Started', 'Application Loss Runs Promised', 'Application Payroll Bookkeeper Provided',
                   'Application Loss Runs Sent', 'UW Filter - UW Decline') THEN 'App Started'
    WHEN stage IN ('Application Submitted', 'Won') THEN 'App Submitted' END AS step
  FROM staged
)
SELECT CAST(year(effective_date) AS INTEGER) AS effective_year,
       CAST(month(effective_date) AS INTEGER) AS effective_month,
       CAST(year(created_at) AS INTEGER) AS created_year,
       CAST(month(created_at) AS INTEGER) AS created_month,
       step,
       CAST(count(*) AS BIGINT) AS total
FROM stepped
WHERE step IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
