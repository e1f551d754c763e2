-- Each user's feature row current at period 8.
SELECT user_id, as_of_period, update_id, feat_max_late_streak, feat_pay_velocity,
       critical_utilization_count
FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id
                               ORDER BY as_of_period DESC, published_at DESC, update_id DESC) AS rn
  FROM feature_updates WHERE as_of_period <= 8
) WHERE rn = 1
