-- The store after merging each user's latest update, one row per key and field.
WITH old AS (
  SELECT record_key, f.name AS field, f.value
  FROM (SELECT record_key, unnest(fields) AS f FROM online_records)
), upd AS (
  SELECT 'customer:' || CAST(user_id AS VARCHAR) AS record_key, field, value FROM (
    SELECT user_id,
           CAST(CAST(coalesce(feat_max_late_streak, 0) AS DOUBLE) AS VARCHAR) AS feat_max_late_streak,
           CAST(CAST(coalesce(feat_pay_velocity, 0) AS DOUBLE) AS VARCHAR) AS feat_pay_velocity,
           CAST(CAST(coalesce(critical_utilization_count, 0) AS DOUBLE) AS VARCHAR) AS critical_utilization_count
    FROM {{latest_feature_updates}}
  ) UNPIVOT (value FOR field IN (feat_max_late_streak, feat_pay_velocity, critical_utilization_count))
)
SELECT record_key, field, value FROM upd
UNION ALL
SELECT o.record_key, o.field, o.value FROM old o
WHERE NOT EXISTS (SELECT 1 FROM upd u WHERE u.record_key = o.record_key AND u.field = o.field)
