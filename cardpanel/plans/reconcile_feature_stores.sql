-- Values on which the online store and freshly computed features disagree.
WITH o AS (
  SELECT record_key, f.name AS feature, TRY_CAST(f.value AS DOUBLE) AS v
  FROM (SELECT record_key, unnest(fields) AS f FROM online_records)
  WHERE f.name IN ('feat_max_late_streak', 'feat_pay_velocity', 'critical_utilization_count')
), online AS (SELECT * FROM o WHERE v IS NOT NULL AND isfinite(v)),
offline AS (
  SELECT 'customer:' || CAST(user_id AS VARCHAR) AS record_key, feature, v FROM (
    SELECT user_id, CAST(feat_max_late_streak AS DOUBLE) AS feat_max_late_streak, feat_pay_velocity,
           CAST(critical_utilization_count AS DOUBLE) AS critical_utilization_count
    FROM {{behavioral_features}}
  ) UNPIVOT (v FOR feature IN (feat_max_late_streak, feat_pay_velocity, critical_utilization_count))
)
SELECT coalesce(a.record_key, b.record_key) AS record_key, coalesce(a.feature, b.feature) AS feature,
       CASE WHEN b.v IS NULL THEN 'missing_online' WHEN a.v IS NULL THEN 'missing_offline' ELSE 'differs' END AS issue,
       a.v AS offline_value, b.v AS online_value
FROM offline a FULL JOIN online b ON a.record_key = b.record_key AND a.feature = b.feature
WHERE a.v IS NULL OR b.v IS NULL OR abs(a.v - b.v) > 0.000001
