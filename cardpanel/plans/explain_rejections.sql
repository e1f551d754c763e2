-- Contribution of each feature to the score of every rejected request.
WITH w AS (SELECT feature, weight FROM model_weights WHERE model_id = 'hybrid_lr_v1' AND feature <> '(intercept)'),
v AS (
  SELECT request_id, feature, value FROM (
    SELECT request_id,
           coalesce(TRY_CAST(map_from_entries(fields)['feat_max_late_streak'] AS DOUBLE), 0) AS feat_max_late_streak,
           coalesce(TRY_CAST(map_from_entries(fields)['feat_pay_velocity'] AS DOUBLE), 0) AS feat_pay_velocity,
           coalesce(TRY_CAST(map_from_entries(fields)['critical_utilization_count'] AS DOUBLE), 0) AS critical_utilization_count,
           coalesce(mean_bill_amt, 0) AS mean_bill_amt, coalesce(max_bill_amt, 0) AS max_bill_amt,
           coalesce(mean_pay_amt, 0) AS mean_pay_amt, coalesce(sum_pay_amt, 0) AS sum_pay_amt
    FROM {{request_lookups}} WHERE status = 200
  ) UNPIVOT (value FOR feature IN (feat_max_late_streak, feat_pay_velocity, critical_utilization_count,
                                   mean_bill_amt, max_bill_amt, mean_pay_amt, sum_pay_amt))
), m AS (SELECT feature, avg(value) AS mean FROM v GROUP BY feature),
c AS (
  SELECT request_id, feature, value, weight * (value - mean) AS contribution
  FROM v JOIN m USING (feature) JOIN w USING (feature)
)
SELECT request_id, feature, value, contribution,
       row_number() OVER (PARTITION BY request_id ORDER BY contribution DESC, feature) AS rank
FROM c WHERE request_id IN (SELECT request_id FROM {{score_loan_requests}} WHERE decision = 'LOAN REJECTED (High Risk)')
