-- The last real stage of each lost lead, from its last landed history row.
WITH last_ AS (
  SELECT lead_id, arg_max(previous_stage, src_seq) AS previous_stage
  FROM lead_history GROUP BY lead_id
)
SELECT l.lead_id, h.previous_stage,
       CASE WHEN h.previous_stage IS NULL OR h.previous_stage = 'Won' THEN 'Lost'
            WHEN h.previous_stage = 'New' THEN 'Connected'
            ELSE h.previous_stage END AS recovered_stage
FROM leads l LEFT JOIN last_ h USING (lead_id)
WHERE l.stage = 'Lost'
