-- Users per value of the streak and utilisation features.
SELECT feature, value, CAST(count(*) AS BIGINT) AS users FROM (
  SELECT 'feat_max_late_streak' AS feature, feat_max_late_streak AS value FROM {{behavioral_features}}
  UNION ALL
  SELECT 'critical_utilization_count', critical_utilization_count FROM {{behavioral_features}}
) GROUP BY feature, value
