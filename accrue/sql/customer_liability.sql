-- Running customer liability: earned premium (WC plus rider) minus net
-- customer payments by coverage-start month, on a dense calendar, summed
-- from the first month; not negated.
WITH pay AS (
  SELECT split_part(labels, '||', 1) AS label,
         CAST(rider_paid * 100 AS HUGEINT) AS paid,
         abs(paid) // 510 AS q, abs(paid) % 510 AS r,
         sign(paid) * (q + CASE WHEN 2 * r > 510 OR (2 * r = 510 AND q % 2 = 1) THEN 1 ELSE 0 END) AS heads,
         CAST(heads * 510 AS DECIMAL(18,0)) / 100 AS installment
  FROM payments
  WHERE coverage_start IS NOT NULL
), snapped AS (
  SELECT label, CAST(installment AS DECIMAL(18,2)) AS installment
  FROM pay
  WHERE NOT coalesce(contains(label, 'ERROR'), false) AND installment > 0
), counted AS (
  SELECT label, installment, count(*) AS n FROM snapped GROUP BY 1, 2
), modal AS (
  SELECT label, arg_max(installment, n * 1000000000000 - CAST(installment * 100 AS BIGINT)) AS installment
  FROM counted GROUP BY label
), pol AS (
  SELECT label, arg_max(policy_id, src_seq) AS policy_id, arg_max(contract_id, src_seq) AS contract_id,
         arg_max(status, src_seq) AS status, arg_max(payment_plan, src_seq) AS payment_plan
  FROM policies WHERE label IS NOT NULL GROUP BY label
), annual AS (
SELECT m.label, p.policy_id, p.contract_id, p.status, p.payment_plan,
       CASE WHEN length(string_split(m.label, '- ')[-1]) = 8
            THEN try_strptime(substr(string_split(m.label, '- ')[-1], 1, 6) || '20' || substr(string_split(m.label, '- ')[-1], 7, 2), '%m/%d/%Y')::DATE END AS start_date,
       m.installment,
       CAST(m.installment * CASE p.payment_plan WHEN 'Annually' THEN 1 WHEN 'Quarterly' THEN 4
                                                WHEN 'Monthly' THEN 12 WHEN 'Pay Go' THEN 12 END AS DECIMAL(18,2)) AS annual_premium
FROM modal m JOIN pol p USING (label)
WHERE NOT coalesce(contains(p.status, 'Flat'), false)
  AND NOT coalesce(contains(p.status, 'Rewrite'), false)
  AND p.payment_plan IN ('Annually', 'Quarterly', 'Monthly', 'Pay Go')
), anchors AS (
SELECT contract_id, register_date, cancel_date
FROM (
  SELECT contract_id,
         count(*) FILTER (WHERE contains(txn_type, 'REGISTER')) AS n_registers,
         count(*) FILTER (WHERE txn_type IN ('CANCEL PRO RATA', 'CANCEL - FLAT')) AS n_cancels,
         max(effective_date) FILTER (WHERE contains(txn_type, 'REGISTER')) AS register_date,
         max(effective_date) FILTER (WHERE txn_type IN ('CANCEL PRO RATA', 'CANCEL - FLAT')) AS cancel_date
  FROM primary_txns
  WHERE contract_id IS NOT NULL
  GROUP BY contract_id
)
WHERE n_registers = 1 AND n_cancels <= 1
), joined AS (
  SELECT a.start_date, a.annual_premium, n.cancel_date,
         CAST(date_diff('day', a.start_date, n.cancel_date) AS HUGEINT) * CAST(a.annual_premium * 100 AS HUGEINT) AS x
  FROM annual a LEFT JOIN anchors n ON a.contract_id = n.contract_id
  WHERE a.start_date IS NOT NULL
), rows AS (
  SELECT start_date, annual_premium, cancel_date,
         CASE WHEN cancel_date IS NULL THEN CAST(annual_premium * 100 AS HUGEINT)
              ELSE sign(x) * (abs(x) // 365 + CASE WHEN 2 * (abs(x) % 365) > 365
                                                     OR (2 * (abs(x) % 365) = 365 AND (abs(x) // 365) % 2 = 1)
                                                   THEN 1 ELSE 0 END)
         END AS final_cents
  FROM joined
), rider_written AS (
SELECT CAST(date_trunc('month', start_date) AS DATE) AS period,
       CAST(sum(annual_premium) AS DECIMAL(18,2)) AS registered,
       CAST(sum(CAST(final_cents AS DECIMAL(38,0)) / 100 - annual_premium) AS DECIMAL(18,2)) AS adjustment,
       CAST(sum(CAST(final_cents AS DECIMAL(38,0)) / 100) AS DECIMAL(18,2)) AS final
FROM rows
GROUP BY 1
), rider_k AS (
  SELECT start_date AS p, CAST(annual_premium * 100 AS HUGEINT) AS amt, final_cents AS fin,
         CAST(date_diff('day', start_date, cancel_date) AS HUGEINT) * 1000000 AS en,
         abs(en) // 30436875 AS eq, abs(en) % 30436875 AS er,
         CASE WHEN cancel_date IS NULL THEN 12
              ELSE greatest(0, sign(en) * (eq + CASE WHEN 2 * er > 30436875 OR (2 * er = 30436875 AND eq % 2 = 1) THEN 1 ELSE 0 END)) END AS e,
         abs(amt) // 12 AS mq, abs(amt) % 12 AS mr,
         sign(amt) * (mq + CASE WHEN 2 * mr > 12 OR (2 * mr = 12 AND mq % 2 = 1) THEN 1 ELSE 0 END) AS m,
         CAST(dayofmonth(last_day(start_date)) AS HUGEINT) AS dim,
         (dim - dayofmonth(start_date)) * 100 AS fn,
         fn // dim AS fq, fn % dim AS fr,
         fq + CASE WHEN 2 * fr > dim OR (2 * fr = dim AND fq % 2 = 1) THEN 1 ELSE 0 END AS frac,
         abs(m * frac) // 100 AS tq, abs(m * frac) % 100 AS tr,
         sign(m) * (tq + CASE WHEN 2 * tr > 100 OR (2 * tr = 100 AND tq % 2 = 1) THEN 1 ELSE 0 END) AS stub
  FROM rows
), rider_offsets AS (
  SELECT p, fin, e, m, stub, unnest(generate_series(CAST(0 AS BIGINT), CAST(e AS BIGINT))) AS i
  FROM rider_k WHERE e >= 0
), rider_earned AS (
  SELECT CAST(date_trunc('month', p + to_months(CAST(i AS INTEGER))) AS DATE) AS period,
         CAST(sum(CASE WHEN i = 0 THEN stub WHEN i < e THEN m ELSE fin - stub - m * (e - 1) END) / 100.0
              AS DECIMAL(18,2)) AS earned_premium
  FROM rider_offsets GROUP BY 1
), wc_counts AS (
  SELECT contract_id,
         count(*) FILTER (WHERE contains(txn_type, 'REGISTER')) AS n_registers,
         count(*) FILTER (WHERE txn_type IN ('CANCEL PRO RATA', 'CANCEL - FLAT')) AS n_cancels,
         max(effective_date) FILTER (WHERE contains(txn_type, 'REGISTER')) AS register_date,
         max(effective_date) FILTER (WHERE txn_type IN ('CANCEL PRO RATA', 'CANCEL - FLAT')) AS cancel_date
  FROM primary_txns WHERE contract_id IS NOT NULL GROUP BY contract_id
), wc_anchors AS (
  SELECT * FROM wc_counts WHERE n_registers = 1 AND n_cancels <= 1 AND register_date IS NOT NULL
), wc_rows_ AS (
  SELECT a.register_date AS p,
         CAST(t.premium * 100 AS HUGEINT) AS amt,
         -- s = max(0, round-half-even(days / 30.436875))
         CAST(date_diff('day', a.register_date, t.effective_date) AS HUGEINT) * 1000000 AS sn,
         abs(sn) // 30436875 AS sq, abs(sn) % 30436875 AS sr,
         greatest(0, sign(sn) * (sq + CASE WHEN 2 * sr > 30436875 OR (2 * sr = 30436875 AND sq % 2 = 1) THEN 1 ELSE 0 END)) AS s,
         CAST(date_diff('day', a.register_date, a.cancel_date) AS HUGEINT) * 1000000 AS en,
         abs(en) // 30436875 AS eq, abs(en) % 30436875 AS er,
         CASE WHEN a.cancel_date IS NULL THEN 12
              ELSE greatest(0, sign(en) * (eq + CASE WHEN 2 * er > 30436875 OR (2 * er = 30436875 AND eq % 2 = 1) THEN 1 ELSE 0 END)) END AS e,
         -- m = r2(amount / 12)
         abs(amt) // 12 AS mq, abs(amt) % 12 AS mr,
         sign(amt) * (mq + CASE WHEN 2 * mr > 12 OR (2 * mr = 12 AND mq % 2 = 1) THEN 1 ELSE 0 END) AS m,
         -- first-month share r2((dim - day) / dim), in hundredths
         CAST(dayofmonth(last_day(a.register_date)) AS HUGEINT) AS dim,
         (dim - dayofmonth(a.register_date)) * 100 AS fn,
         fn // dim AS fq, fn % dim AS fr,
         fq + CASE WHEN 2 * fr > dim OR (2 * fr = dim AND fq % 2 = 1) THEN 1 ELSE 0 END AS frac,
         -- stub = r2(m * frac)
         abs(m * frac) // 100 AS tq, abs(m * frac) % 100 AS tr,
         sign(m) * (tq + CASE WHEN 2 * tr > 100 OR (2 * tr = 100 AND tq % 2 = 1) THEN 1 ELSE 0 END) AS stub
  FROM primary_txns t JOIN wc_anchors a USING (contract_id)
  WHERE t.premium IS NOT NULL AND t.effective_date IS NOT NULL
), wc_offsets AS (
  SELECT p, amt, s, e, m, stub, unnest(generate_series(CAST(s AS BIGINT), CAST(e AS BIGINT))) AS i
  FROM wc_rows_
  WHERE s <= e
), wc_earned AS (
SELECT CAST(date_trunc('month', p + to_months(CAST(i AS INTEGER))) AS DATE) AS period,
       CAST(sum(CASE WHEN i = 0 THEN stub
                     WHEN i < e THEN m
                     ELSE amt - (CASE WHEN s = 0 THEN stub ELSE 0 END) - m * (e - greatest(s, 1)) END) / 100.0
            AS DECIMAL(18,2)) AS earned_premium
FROM wc_offsets
GROUP BY 1
), com_counts AS (
  SELECT contract_id,
         count(*) FILTER (WHERE contains(txn_type, 'REGISTER')) AS n_registers,
         count(*) FILTER (WHERE txn_type IN ('CANCEL PRO RATA', 'CANCEL - FLAT')) AS n_cancels,
         max(effective_date) FILTER (WHERE contains(txn_type, 'REGISTER')) AS register_date,
         max(effective_date) FILTER (WHERE txn_type IN ('CANCEL PRO RATA', 'CANCEL - FLAT')) AS cancel_date
  FROM primary_txns WHERE contract_id IS NOT NULL GROUP BY contract_id
), com_anchors AS (
  SELECT * FROM com_counts WHERE n_registers = 1 AND n_cancels <= 1 AND register_date IS NOT NULL
), com_rows_ AS (
  SELECT a.register_date AS p,
         CAST(r.premium * 100 AS HUGEINT) * CAST(r.commission_pct * 100 AS HUGEINT) AS amt,
         CAST(10000 AS HUGEINT) AS den,
         CAST(date_diff('day', a.register_date, r.effective_date) AS HUGEINT) * 1000000 AS sn,
         abs(sn) // 30436875 AS sq, abs(sn) % 30436875 AS sr,
         greatest(0, sign(sn) * (sq + CASE WHEN 2 * sr > 30436875 OR (2 * sr = 30436875 AND sq % 2 = 1) THEN 1 ELSE 0 END)) AS s,
         CAST(date_diff('day', a.register_date, a.cancel_date) AS HUGEINT) * 1000000 AS en,
         abs(en) // 30436875 AS eq, abs(en) % 30436875 AS er,
         CASE WHEN a.cancel_date IS NULL THEN 12
              ELSE greatest(0, sign(en) * (eq + CASE WHEN 2 * er > 30436875 OR (2 * er = 30436875 AND eq % 2 = 1) THEN 1 ELSE 0 END)) END AS e,
         abs(amt) // (12 * den) AS mq, abs(amt) % (12 * den) AS mr,
         sign(amt) * (mq + CASE WHEN 2 * mr > 12 * den OR (2 * mr = 12 * den AND mq % 2 = 1) THEN 1 ELSE 0 END) AS m,
         CAST(dayofmonth(last_day(a.register_date)) AS HUGEINT) AS dim,
         (dim - dayofmonth(a.register_date)) * 100 AS fn,
         fn // dim AS fq, fn % dim AS fr,
         fq + CASE WHEN 2 * fr > dim OR (2 * fr = dim AND fq % 2 = 1) THEN 1 ELSE 0 END AS frac,
         abs(m * frac) // 100 AS tq, abs(m * frac) % 100 AS tr,
         sign(m) * (tq + CASE WHEN 2 * tr > 100 OR (2 * tr = 100 AND tq % 2 = 1) THEN 1 ELSE 0 END) AS stub
  FROM rating r JOIN com_anchors a USING (contract_id)
  WHERE r.premium IS NOT NULL AND r.commission_pct IS NOT NULL AND r.effective_date IS NOT NULL
), com_offsets AS (
  SELECT p, amt, den, s, e, m, stub, unnest(generate_series(CAST(s AS BIGINT), CAST(e AS BIGINT))) AS i
  FROM com_rows_ WHERE s <= e
), com_amounts AS (
  SELECT p, i,
         amt - (CASE WHEN s = 0 THEN stub ELSE 0 END + m * (e - greatest(s, 1))) * den AS un,
         abs(un) // den AS uq, abs(un) % den AS ur,
         sign(un) * (uq + CASE WHEN 2 * ur > den OR (2 * ur = den AND uq % 2 = 1) THEN 1 ELSE 0 END) AS true_up,
         CASE WHEN i = 0 THEN stub WHEN i < e THEN m ELSE true_up END AS amount
  FROM com_offsets
), commission_earned AS (
SELECT CAST(date_trunc('month', p + to_months(CAST(i AS INTEGER))) AS DATE) AS period,
       CAST(sum(amount) / 100.0 AS DECIMAL(18,2)) AS earned_revenue
FROM com_amounts
GROUP BY 1
), earned_totals AS (
  SELECT period,
         CAST(coalesce(w.earned_premium, 0) AS DECIMAL(18,2)) AS wc_premium,
         CAST(coalesce(r.earned_premium, 0) AS DECIMAL(18,2)) AS rider_premium,
         CAST(coalesce(w.earned_premium, 0) + coalesce(r.earned_premium, 0) AS DECIMAL(18,2)) AS total_premium,
         CAST(coalesce(c.earned_revenue, 0) AS DECIMAL(18,2)) AS wc_revenue,
         CAST(coalesce(r.earned_premium, 0) * 0.18 AS DECIMAL(24,6)) AS rider_revenue,
         CAST(coalesce(c.earned_revenue, 0) + coalesce(r.earned_premium, 0) * 0.18 AS DECIMAL(24,6)) AS total_revenue
  FROM wc_earned w FULL OUTER JOIN rider_earned r USING (period) FULL OUTER JOIN commission_earned c USING (period)
), paid AS (
  SELECT CAST(date_trunc('month', coverage_start) AS DATE) AS period,
         CAST(sum(coalesce(wc_paid, 0) - coalesce(paid_to_lender, 0) + coalesce(rider_paid, 0)) AS DECIMAL(18,2)) AS paid
  FROM payments WHERE coverage_start IS NOT NULL GROUP BY 1
), bounds AS (
  SELECT min(period) AS lo, max(period) AS hi FROM (SELECT period FROM earned_totals UNION ALL SELECT period FROM paid)
), months AS (
  SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS period FROM bounds
)
SELECT m.period, CAST(coalesce(e.total_premium, 0) AS DECIMAL(18,2)) AS earned,
       CAST(coalesce(p.paid, 0) AS DECIMAL(18,2)) AS paid,
       CAST(sum(coalesce(e.total_premium, 0) - coalesce(p.paid, 0))
            OVER (ORDER BY m.period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS liability
FROM months m LEFT JOIN earned_totals e USING (period) LEFT JOIN paid p USING (period)
