-- Monthly earned WC premium by stub amortisation of each primary transaction.
-- Amounts are whole cents; every rounding is half to even on the exact value.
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
  FROM primary_txns t JOIN anchors a USING (contract_id)
  WHERE t.premium IS NOT NULL AND t.effective_date IS NOT NULL
), offsets AS (
  SELECT p, amt, s, e, m, stub, unnest(generate_series(CAST(s AS BIGINT), CAST(e AS BIGINT))) AS i
  FROM rows_
  WHERE s <= e
)
SELECT CAST(date_trunc('month', p + to_months(CAST(i AS INTEGER))) AS DATE) AS period,
       CAST(sum(CASE WHEN i = 0 THEN stub
                     WHEN i < e THEN m
                     ELSE amt - (CASE WHEN s = 0 THEN stub ELSE 0 END) - m * (e - greatest(s, 1)) END) / 100.0
            AS DECIMAL(18,2)) AS earned_premium
FROM offsets
GROUP BY 1
