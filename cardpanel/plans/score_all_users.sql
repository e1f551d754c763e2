-- Fixed hybrid logistic score of every user of the feature table.
WITH w AS (SELECT feature, weight FROM model_weights WHERE model_id = 'hybrid_lr_v1'),
v AS (
  SELECT DISTINCT user_id, month_idx, bill_amt, pay_amt, is_default
  FROM statements WHERE month_idx BETWEEN 0 AND 11
), m AS (
  SELECT user_id,
         coalesce(avg(CASE WHEN (CAST(bill_amt AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE bill_amt END), 0) AS m1,
         coalesce(max(CASE WHEN (CAST(bill_amt AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE bill_amt END), 0) AS m2,
         coalesce(avg(CASE WHEN (CAST(pay_amt AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE pay_amt END), 0) AS m3,
         coalesce(sum(CASE WHEN (CAST(pay_amt AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE pay_amt END), 0) AS m4
  FROM v GROUP BY user_id
), s AS (
  SELECT f.user_id, 1.0 / (1.0 + exp(-(
           (SELECT sum(weight) FROM w WHERE feature = '(intercept)')
           + f.feat_max_late_streak * (SELECT sum(weight) FROM w WHERE feature = 'feat_max_late_streak')
           + f.feat_pay_velocity * (SELECT sum(weight) FROM w WHERE feature = 'feat_pay_velocity')
           + f.critical_utilization_count * (SELECT sum(weight) FROM w WHERE feature = 'critical_utilization_count')
           + m.m1 * (SELECT sum(weight) FROM w WHERE feature = 'mean_bill_amt')
           + m.m2 * (SELECT sum(weight) FROM w WHERE feature = 'max_bill_amt')
           + m.m3 * (SELECT sum(weight) FROM w WHERE feature = 'mean_pay_amt')
           + m.m4 * (SELECT sum(weight) FROM w WHERE feature = 'sum_pay_amt')))) AS probability
  FROM {{behavioral_features}} f JOIN m ON m.user_id = f.user_id
)
SELECT user_id, probability,
       CASE WHEN probability > 0.4 THEN 'LOAN REJECTED (High Risk)' ELSE 'LOAN APPROVED (Safe Risk)' END AS decision
FROM s
