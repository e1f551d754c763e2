-- Fixed hybrid logistic score and decision of every distinct request.
WITH w AS (SELECT feature, weight FROM model_weights WHERE model_id = 'hybrid_lr_v1'),
r AS (
  SELECT request_id, user_id, status, received_at,
         coalesce(TRY_CAST(map_from_entries(fields)['feat_max_late_streak'] AS DOUBLE), 0) AS f1,
         coalesce(TRY_CAST(map_from_entries(fields)['feat_pay_velocity'] AS DOUBLE), 0) AS f2,
         coalesce(TRY_CAST(map_from_entries(fields)['critical_utilization_count'] AS DOUBLE), 0) AS f3,
         coalesce(mean_bill_amt, 0) AS m1, coalesce(max_bill_amt, 0) AS m2,
         coalesce(mean_pay_amt, 0) AS m3, coalesce(sum_pay_amt, 0) AS m4
  FROM {{request_lookups}}
), s AS (
  SELECT request_id, user_id, status, received_at,
         CASE WHEN status = 200 THEN 1.0 / (1.0 + exp(-(
           (SELECT sum(weight) FROM w WHERE feature = '(intercept)')
           + f1 * (SELECT sum(weight) FROM w WHERE feature = 'feat_max_late_streak')
           + f2 * (SELECT sum(weight) FROM w WHERE feature = 'feat_pay_velocity')
           + f3 * (SELECT sum(weight) FROM w WHERE feature = 'critical_utilization_count')
           + m1 * (SELECT sum(weight) FROM w WHERE feature = 'mean_bill_amt')
           + m2 * (SELECT sum(weight) FROM w WHERE feature = 'max_bill_amt')
           + m3 * (SELECT sum(weight) FROM w WHERE feature = 'mean_pay_amt')
           + m4 * (SELECT sum(weight) FROM w WHERE feature = 'sum_pay_amt')))) END AS probability
  FROM r
)
SELECT request_id, user_id, status, probability,
       CASE WHEN probability > 0.4 THEN 'LOAN REJECTED (High Risk)'
            WHEN probability IS NOT NULL THEN 'LOAN APPROVED (Safe Risk)' END AS decision
FROM s
