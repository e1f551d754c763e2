-- Each user's winning update: greatest period, then publication time, then id.
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id
                               ORDER BY as_of_period DESC, published_at DESC, update_id DESC) AS rn
  FROM feature_updates
) WHERE rn = 1
