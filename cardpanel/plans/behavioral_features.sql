-- Behavioural features per kept user, written independently of the Spark job:
-- late streak by gaps-and-islands over a dense (user x axis period) grid,
-- velocity by positions on the axis, utilisation by a plain count.
WITH v AS (
  SELECT DISTINCT user_id, month_idx, bill_amt, pay_amt, is_default
  FROM statements WHERE month_idx BETWEEN 0 AND 11
), bad AS (
  SELECT DISTINCT user_id FROM v GROUP BY user_id, month_idx HAVING count(*) > 1
), p AS (
  SELECT * FROM v WHERE user_id NOT IN (SELECT user_id FROM bad)
), axis AS (
  SELECT m, row_number() OVER (ORDER BY m) AS pos, count(*) OVER () AS n
  FROM (SELECT DISTINCT month_idx AS m FROM p)
), users AS (
  SELECT user_id, max(month_idx) AS as_of_period FROM p GROUP BY user_id
), lim AS (
  SELECT id, max(limit_bal) AS limit_bal FROM accounts GROUP BY id
), dense AS (
  SELECT u.user_id, a.pos, a.n,
         CASE WHEN p.bill_amt IS NULL OR (CAST(p.bill_amt AS VARCHAR) IN ('nan', '-nan')) THEN 0.0 ELSE p.bill_amt END AS bill,
         CASE WHEN p.pay_amt IS NULL OR (CAST(p.pay_amt AS VARCHAR) IN ('nan', '-nan')) THEN 0.0 ELSE p.pay_amt END AS pay
  FROM users u CROSS JOIN axis a
  LEFT JOIN p ON p.user_id = u.user_id AND p.month_idx = a.m
), flagged AS (
  SELECT *, (pay < bill - 100.0 AND bill > 0.0) AS late,
         pay / NULLIF(bill + 1.0, 0.0) AS raw_ratio
  FROM dense
), ratio AS (
  SELECT *, CASE WHEN raw_ratio IS NULL OR (CAST(raw_ratio AS VARCHAR) IN ('nan', '-nan')) OR isinf(raw_ratio) THEN 0.0
                 ELSE raw_ratio END AS r,
         pos - row_number() OVER (PARTITION BY user_id, late ORDER BY pos) AS island
  FROM flagged
), streaks AS (
  SELECT user_id, max(len) AS streak FROM (
    SELECT user_id, island, count(*) AS len FROM ratio WHERE late GROUP BY user_id, island)
  GROUP BY user_id
), vel AS (
  SELECT user_id,
         CASE WHEN max(n) >= 3
              THEN (max(CASE WHEN pos = n THEN r END) - max(CASE WHEN pos = n - 2 THEN r END)) / 2.0
              ELSE -max(CASE WHEN pos = 1 THEN r END) / 2.0 END + 0.0 AS velocity
  FROM ratio GROUP BY user_id
), util AS (
  SELECT d.user_id,
         count(*) FILTER (WHERE l.id IS NULL AND d.bill > 0.9::DOUBLE * 10000.0
                          OR l.id IS NOT NULL AND l.limit_bal <> 0
                             AND d.bill > 0.9::DOUBLE * l.limit_bal) AS crit
  FROM dense d LEFT JOIN lim l ON l.id = d.user_id GROUP BY d.user_id
)
SELECT u.user_id,
       CAST(coalesce(s.streak, 0) AS INTEGER) AS feat_max_late_streak,
       CAST(v.velocity AS DOUBLE) AS feat_pay_velocity,
       CAST(t.crit AS INTEGER) AS critical_utilization_count,
       CAST(u.as_of_period AS INTEGER) AS as_of_period
FROM users u
JOIN vel v ON v.user_id = u.user_id
JOIN util t ON t.user_id = u.user_id
LEFT JOIN streaks s ON s.user_id = u.user_id
