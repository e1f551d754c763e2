-- One label per user: the largest label of the smallest labelled valid period.
SELECT user_id, CAST(max(is_default) AS INTEGER) AS is_default FROM (
  SELECT user_id, month_idx, is_default,
         min(month_idx) OVER (PARTITION BY user_id) AS first_month
  FROM statements WHERE month_idx BETWEEN 0 AND 11 AND is_default IS NOT NULL
) WHERE month_idx = first_month GROUP BY user_id
