-- Share of late payers who are late again, by cycle and current streak, over a dense user x period grid.
WITH v AS (
  SELECT DISTINCT user_id, month_idx, bill_amt, pay_amt, is_default FROM statements WHERE month_idx BETWEEN 0 AND 11
), p AS (
  SELECT * FROM v WHERE user_id NOT IN (SELECT user_id FROM v GROUP BY user_id, month_idx HAVING count(*) > 1)
), axis AS (
  SELECT m, row_number() OVER (ORDER BY m) AS pos FROM (SELECT DISTINCT month_idx AS m FROM p)
), dense AS (
  SELECT u.user_id, a.m, a.pos, p.user_id IS NOT NULL AS present,
         coalesce(CASE WHEN CAST(p.pay_amt AS VARCHAR) NOT IN ('nan', '-nan') THEN p.pay_amt END, 0)
           < coalesce(CASE WHEN CAST(p.bill_amt AS VARCHAR) NOT IN ('nan', '-nan') THEN p.bill_amt END, 0) - 100
         AND coalesce(CASE WHEN CAST(p.bill_amt AS VARCHAR) NOT IN ('nan', '-nan') THEN p.bill_amt END, 0) > 0 AS late
  FROM (SELECT DISTINCT user_id FROM p) u CROSS JOIN axis a LEFT JOIN p ON p.user_id = u.user_id AND p.month_idx = a.m
), s AS (
  SELECT m, present, pos - coalesce(max(CASE WHEN NOT late THEN pos END) OVER w, 0) AS streak,
         lead(present) OVER w AS next_present, lead(late) OVER w AS next_late
  FROM dense WINDOW w AS (PARTITION BY user_id ORDER BY pos)
)
SELECT m AS month_idx, CAST(streak AS INTEGER) AS streak, count(*) AS users, count(*) FILTER (WHERE next_late) AS rolled,
       count(*) FILTER (WHERE next_late) / count(*) AS roll_rate
FROM s WHERE present AND next_present GROUP BY ALL
