-- Defect counts of the published feature stream, one row per check.
WITH u AS (SELECT DISTINCT * FROM feature_updates),
inst AS (SELECT user_id, published_at, max(as_of_period) AS p FROM u GROUP BY 1, 2),
late AS (
  SELECT count(*) AS n FROM u
  WHERE as_of_period < (SELECT max(i.p) FROM inst i
                        WHERE i.user_id = u.user_id AND i.published_at < u.published_at)
)
SELECT "check", CAST(value AS BIGINT) AS value FROM (VALUES
  ('rows', (SELECT count(*) FROM feature_updates)),
  ('redelivered_rows', (SELECT count(*) FROM feature_updates) - (SELECT count(DISTINCT update_id) FROM feature_updates)),
  ('recomputed_pairs', (SELECT count(*) FROM (SELECT 1 FROM u GROUP BY user_id, as_of_period HAVING count(*) > 1))),
  ('same_instant_pairs', (SELECT count(*) FROM (SELECT DISTINCT user_id, as_of_period FROM u
                          GROUP BY user_id, as_of_period, published_at HAVING count(*) > 1))),
  ('late_rows', (SELECT n FROM late)),
  ('null_streak', (SELECT count(*) FROM u WHERE feat_max_late_streak IS NULL)),
  ('null_velocity', (SELECT count(*) FROM u WHERE feat_pay_velocity IS NULL)),
  ('null_utilization', (SELECT count(*) FROM u WHERE critical_utilization_count IS NULL)),
  ('users', (SELECT count(DISTINCT user_id) FROM u))
) t("check", value)
