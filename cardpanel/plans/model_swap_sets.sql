-- Decisions of every model on every answered request, against those of the magnitude-only model.
WITH x AS (
  SELECT request_id, user_id, unnest([
    {'feature': '(intercept)', 'value': 1.0::DOUBLE},
    {'feature': 'feat_max_late_streak', 'value': TRY_CAST(map_from_entries(fields)['feat_max_late_streak'] AS DOUBLE)},
    {'feature': 'feat_pay_velocity', 'value': TRY_CAST(map_from_entries(fields)['feat_pay_velocity'] AS DOUBLE)},
    {'feature': 'critical_utilization_count', 'value': TRY_CAST(map_from_entries(fields)['critical_utilization_count'] AS DOUBLE)},
    {'feature': 'mean_bill_amt', 'value': mean_bill_amt}, {'feature': 'max_bill_amt', 'value': max_bill_amt},
    {'feature': 'mean_pay_amt', 'value': mean_pay_amt}, {'feature': 'sum_pay_amt', 'value': sum_pay_amt}]) AS f
  FROM {{request_lookups}} WHERE status = 200
), d AS (
  SELECT request_id, user_id, model_id,
         CASE WHEN 1 / (1 + exp(-sum(weight * coalesce(f.value, 0)))) > 0.4
              THEN 'LOAN REJECTED (High Risk)' ELSE 'LOAN APPROVED (Safe Risk)' END AS decision
  FROM x JOIN model_weights w ON w.feature = x.f.feature GROUP BY ALL
), labels AS (
  SELECT CAST(id AS VARCHAR) AS user_id, max(default_payment_next_month) AS label
  FROM accounts WHERE id >= 0 AND default_payment_next_month IS NOT NULL GROUP BY id
)
SELECT n.model_id, o.decision AS old_decision, n.decision AS new_decision,
       count(DISTINCT n.request_id) AS requests, count(DISTINCT n.user_id) AS applicants,
       count(DISTINCT l.user_id) AS labelled, count(DISTINCT l.user_id) FILTER (WHERE l.label = 1) AS defaults,
       count(DISTINCT l.user_id) FILTER (WHERE l.label = 1) / nullif(count(DISTINCT l.user_id), 0) AS default_rate
FROM d n JOIN d o ON o.request_id = n.request_id AND o.model_id = 'magnitude_lr_v1'
LEFT JOIN labels l ON l.user_id = n.user_id
WHERE n.model_id <> 'magnitude_lr_v1' GROUP BY ALL
