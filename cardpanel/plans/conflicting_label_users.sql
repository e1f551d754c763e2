-- Users whose distinct statement rows carry both labels.
WITH v AS (
  SELECT DISTINCT user_id, month_idx, bill_amt, pay_amt, is_default
  FROM statements WHERE month_idx BETWEEN 0 AND 11 AND is_default IS NOT NULL
), firsts AS (
  SELECT user_id, max(is_default) AS first_label FROM v
  WHERE (user_id, month_idx) IN (SELECT (user_id, min(month_idx)) FROM v GROUP BY user_id)
  GROUP BY user_id
)
SELECT v.user_id,
       CAST(count(*) FILTER (WHERE is_default = 0) AS BIGINT) AS rows_0,
       CAST(count(*) FILTER (WHERE is_default = 1) AS BIGINT) AS rows_1,
       CAST(any_value(f.first_label) AS INTEGER) AS first_label
FROM v JOIN firsts f ON f.user_id = v.user_id
GROUP BY v.user_id
HAVING count(*) FILTER (WHERE is_default = 0) > 0 AND count(*) FILTER (WHERE is_default = 1) > 0
