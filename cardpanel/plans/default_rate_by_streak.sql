-- Default rate of labelled users per longest late streak.
SELECT f.feat_max_late_streak, CAST(count(*) AS BIGINT) AS users,
       CAST(sum(l.is_default) AS BIGINT) AS defaults,
       sum(l.is_default) / count(*) AS default_rate
FROM {{behavioral_features}} f JOIN {{first_labels}} l ON l.user_id = f.user_id
GROUP BY f.feat_max_late_streak
