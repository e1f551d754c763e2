-- Panel users by the source of their credit limit.
WITH users AS (
  SELECT DISTINCT user_id FROM statements WHERE month_idx BETWEEN 0 AND 11
), lim AS (
  SELECT id, max(limit_bal) AS limit_bal FROM accounts GROUP BY id
)
SELECT CASE WHEN l.id IS NULL THEN 'no_account_row'
            WHEN l.limit_bal IS NULL THEN 'null_limit'
            WHEN l.limit_bal = 0 THEN 'zero_limit'
            ELSE 'positive_limit' END AS limit_case,
       CAST(count(*) AS BIGINT) AS users
FROM users u LEFT JOIN lim l ON l.id = u.user_id
GROUP BY 1
