-- Wide pivot of the kept panel with the sheet limit and the first label.
WITH v AS (
  SELECT DISTINCT user_id, month_idx, bill_amt, pay_amt, is_default
  FROM statements WHERE month_idx BETWEEN 0 AND 11
), bad AS (
  SELECT DISTINCT user_id FROM v GROUP BY user_id, month_idx HAVING count(*) > 1
), p AS (
  SELECT *, CASE WHEN bill_amt IS NULL OR (CAST(bill_amt AS VARCHAR) IN ('nan', '-nan')) THEN 0.0 ELSE bill_amt END AS b,
            CASE WHEN pay_amt IS NULL OR (CAST(pay_amt AS VARCHAR) IN ('nan', '-nan')) THEN 0.0 ELSE pay_amt END AS q
  FROM v WHERE user_id NOT IN (SELECT user_id FROM bad)
), lab AS (
  SELECT user_id, arg_min(is_default, month_idx) AS is_default
  FROM p WHERE is_default IS NOT NULL GROUP BY user_id
), lim AS (
  SELECT id, max(limit_bal) AS limit_bal FROM accounts GROUP BY id
)
SELECT p.user_id, CAST(any_value(lim.limit_bal) AS DOUBLE) AS limit_bal,
       CAST(any_value(lab.is_default) AS INTEGER) AS is_default,
       sum(CASE WHEN month_idx = 0 THEN b ELSE 0 END) AS bill_m0,
       sum(CASE WHEN month_idx = 1 THEN b ELSE 0 END) AS bill_m1,
       sum(CASE WHEN month_idx = 2 THEN b ELSE 0 END) AS bill_m2,
       sum(CASE WHEN month_idx = 3 THEN b ELSE 0 END) AS bill_m3,
       sum(CASE WHEN month_idx = 4 THEN b ELSE 0 END) AS bill_m4,
       sum(CASE WHEN month_idx = 5 THEN b ELSE 0 END) AS bill_m5,
       sum(CASE WHEN month_idx = 6 THEN b ELSE 0 END) AS bill_m6,
       sum(CASE WHEN month_idx = 7 THEN b ELSE 0 END) AS bill_m7,
       sum(CASE WHEN month_idx = 8 THEN b ELSE 0 END) AS bill_m8,
       sum(CASE WHEN month_idx = 9 THEN b ELSE 0 END) AS bill_m9,
       sum(CASE WHEN month_idx = 10 THEN b ELSE 0 END) AS bill_m10,
       sum(CASE WHEN month_idx = 11 THEN b ELSE 0 END) AS bill_m11,
       sum(CASE WHEN month_idx = 0 THEN q ELSE 0 END) AS pay_m0,
       sum(CASE WHEN month_idx = 1 THEN q ELSE 0 END) AS pay_m1,
       sum(CASE WHEN month_idx = 2 THEN q ELSE 0 END) AS pay_m2,
       sum(CASE WHEN month_idx = 3 THEN q ELSE 0 END) AS pay_m3,
       sum(CASE WHEN month_idx = 4 THEN q ELSE 0 END) AS pay_m4,
       sum(CASE WHEN month_idx = 5 THEN q ELSE 0 END) AS pay_m5,
       sum(CASE WHEN month_idx = 6 THEN q ELSE 0 END) AS pay_m6,
       sum(CASE WHEN month_idx = 7 THEN q ELSE 0 END) AS pay_m7,
       sum(CASE WHEN month_idx = 8 THEN q ELSE 0 END) AS pay_m8,
       sum(CASE WHEN month_idx = 9 THEN q ELSE 0 END) AS pay_m9,
       sum(CASE WHEN month_idx = 10 THEN q ELSE 0 END) AS pay_m10,
       sum(CASE WHEN month_idx = 11 THEN q ELSE 0 END) AS pay_m11
FROM p LEFT JOIN lim ON lim.id = p.user_id LEFT JOIN lab ON lab.user_id = p.user_id
GROUP BY p.user_id
