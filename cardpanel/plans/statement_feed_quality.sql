-- Defect counts of the statement feed, one row per check.
WITH s AS (SELECT * FROM statements),
valid AS (SELECT DISTINCT user_id, month_idx, bill_amt, pay_amt, is_default FROM s
          WHERE month_idx BETWEEN 0 AND 11),
lab AS (SELECT user_id, min(is_default) AS lo, max(is_default) AS hi FROM s GROUP BY user_id)
SELECT * FROM (VALUES
  ('rows', (SELECT count(*) FROM s)),
  ('bad_period_rows', (SELECT count(*) FROM s WHERE month_idx < 0 OR month_idx > 11)),
  ('repeat_rows', (SELECT count(*) FROM s) - (SELECT count(*) FROM (SELECT DISTINCT * FROM s))),
  ('conflicting_pairs', (SELECT count(*) FROM (SELECT user_id, month_idx FROM valid
                         GROUP BY 1, 2 HAVING count(*) > 1))),
  ('null_bill', (SELECT count(*) FROM s WHERE bill_amt IS NULL)),
  ('nan_bill', (SELECT count(*) FROM s WHERE (CAST(bill_amt AS VARCHAR) IN ('nan', '-nan')))),
  ('null_pay', (SELECT count(*) FROM s WHERE pay_amt IS NULL)),
  ('nan_pay', (SELECT count(*) FROM s WHERE (CAST(pay_amt AS VARCHAR) IN ('nan', '-nan')))),
  ('null_label_rows', (SELECT count(*) FROM s WHERE is_default IS NULL)),
  ('conflicting_label_users', (SELECT count(*) FROM lab WHERE lo = 0 AND hi = 1)),
  ('users', (SELECT count(DISTINCT user_id) FROM s))
) t("check", value)
