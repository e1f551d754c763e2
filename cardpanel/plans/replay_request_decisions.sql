-- Decision of every distinct request by its user's record when it arrived.
WITH w AS (SELECT feature, weight FROM model_weights WHERE model_id = 'hybrid_lr_v1'),
r AS (SELECT DISTINCT * FROM loan_requests),
u AS (
  SELECT * FROM (
    SELECT r.request_id, f.update_id, coalesce(f.feat_max_late_streak, 0) AS g1,
           coalesce(f.feat_pay_velocity, 0) AS g2, coalesce(f.critical_utilization_count, 0) AS g3,
           row_number() OVER (PARTITION BY r.request_id
                              ORDER BY f.as_of_period DESC, f.published_at DESC, f.update_id DESC) AS rn
    FROM r JOIN feature_updates f ON CAST(f.user_id AS VARCHAR) = r.user_id AND f.published_at <= r.received_at
  ) WHERE rn = 1
), v AS (
  SELECT r.*, u.update_id,
         CASE WHEN r.user_id IS NULL OR r.user_id = '' THEN 400
              WHEN u.request_id IS NULL AND o.record_key IS NULL THEN 404 ELSE 200 END AS status,
         coalesce(g1, TRY_CAST(map_from_entries(fields)['feat_max_late_streak'] AS DOUBLE), 0) AS f1,
         coalesce(g2, TRY_CAST(map_from_entries(fields)['feat_pay_velocity'] AS DOUBLE), 0) AS f2,
         coalesce(g3, TRY_CAST(map_from_entries(fields)['critical_utilization_count'] AS DOUBLE), 0) AS f3
  FROM r LEFT JOIN u ON u.request_id = r.request_id
  LEFT JOIN online_records o ON o.record_key = 'customer:' || r.user_id
), s AS (
  SELECT request_id, user_id, status, update_id,
         CASE WHEN status = 200 THEN 1.0 / (1.0 + exp(-(
           (SELECT sum(weight) FROM w WHERE feature = '(intercept)')
           + f1 * (SELECT sum(weight) FROM w WHERE feature = 'feat_max_late_streak')
           + f2 * (SELECT sum(weight) FROM w WHERE feature = 'feat_pay_velocity')
           + f3 * (SELECT sum(weight) FROM w WHERE feature = 'critical_utilization_count')
           + coalesce(mean_bill_amt, 0) * (SELECT sum(weight) FROM w WHERE feature = 'mean_bill_amt')
           + coalesce(max_bill_amt, 0) * (SELECT sum(weight) FROM w WHERE feature = 'max_bill_amt')
           + coalesce(mean_pay_amt, 0) * (SELECT sum(weight) FROM w WHERE feature = 'mean_pay_amt')
           + coalesce(sum_pay_amt, 0) * (SELECT sum(weight) FROM w WHERE feature = 'sum_pay_amt')))) END AS probability
  FROM v
)
SELECT request_id, user_id, status, update_id, probability,
       CASE WHEN probability > 0.4 THEN 'LOAN REJECTED (High Risk)'
            WHEN probability IS NOT NULL THEN 'LOAN APPROVED (Safe Risk)' END AS decision
FROM s
