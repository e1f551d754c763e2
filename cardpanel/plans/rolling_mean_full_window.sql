-- Trailing mean of bill_amt defined only over three present values.
WITH v AS (
  SELECT DISTINCT user_id, month_idx, bill_amt, pay_amt, is_default
  FROM statements WHERE month_idx BETWEEN 0 AND 11
), bad AS (
  SELECT DISTINCT user_id FROM v GROUP BY user_id, month_idx HAVING count(*) > 1
), w AS (
  SELECT user_id, month_idx, bill_amt,
         count(CASE WHEN (CAST(bill_amt AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE bill_amt END) OVER fr AS n,
         avg(CASE WHEN (CAST(bill_amt AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE bill_amt END) OVER fr AS m
  FROM v WHERE user_id NOT IN (SELECT user_id FROM bad)
  WINDOW fr AS (PARTITION BY user_id ORDER BY month_idx ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
)
SELECT user_id, CAST(month_idx AS INTEGER) AS month_idx, bill_amt,
       CASE WHEN n = 3 THEN m END AS rolling_mean
FROM w
