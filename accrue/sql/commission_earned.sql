-- Monthly earned WC commission: stub amortisation of each rating line's
-- unrounded commission premium * pct / 100, held as cents * 10^4.
WITH counts AS (
  SELECT contract_id,
         count(*) FILTER (WHERE contains(txn_type, 'REGISTER')) AS n_registers,
         count(*) FILTER (WHERE txn_type IN ('CANCEL PRO RATA', 'CANCEL - FLAT')) AS n_cancels,
         max(effective_date) FILTER (WHERE contains(txn_type, 'REGISTER')) AS register_date,
         max(effective_date) FILTER (WHERE txn_type IN ('CANCEL PRO RATA', 'CANCEL - FLAT')) AS cancel_date
  FROM primary_txns WHERE contract_id IS NOT NULL GROUP BY contract_id
), anchors AS (
  SELECT * FROM counts WHERE n_registers = 1 AND n_cancels <= 1 AND register_date IS NOT NULL
), rows_ AS (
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
  FROM rating r JOIN anchors a USING (contract_id)
  WHERE r.premium IS NOT NULL AND r.commission_pct IS NOT NULL AND r.effective_date IS NOT NULL
), offsets AS (
  SELECT p, amt, den, s, e, m, stub, unnest(generate_series(CAST(s AS BIGINT), CAST(e AS BIGINT))) AS i
  FROM rows_ WHERE s <= e
), amounts AS (
  SELECT p, i,
         amt - (CASE WHEN s = 0 THEN stub ELSE 0 END + m * (e - greatest(s, 1))) * den AS un,
         abs(un) // den AS uq, abs(un) % den AS ur,
         sign(un) * (uq + CASE WHEN 2 * ur > den OR (2 * ur = den AND uq % 2 = 1) THEN 1 ELSE 0 END) AS true_up,
         CASE WHEN i = 0 THEN stub WHEN i < e THEN m ELSE true_up END AS amount
  FROM offsets
)
SELECT CAST(date_trunc('month', p + to_months(CAST(i AS INTEGER))) AS DATE) AS period,
       CAST(sum(amount) / 100.0 AS DECIMAL(18,2)) AS earned_revenue
FROM amounts
GROUP BY 1
