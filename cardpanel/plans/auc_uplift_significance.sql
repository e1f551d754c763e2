-- Uplift of each model's test AUC over the magnitude-only model with its standard error over users.
WITH r AS (
  SELECT model_version AS m, user_id, outcome, probability AS p FROM score_log
  WHERE sample = 'test' AND outcome IS NOT NULL AND probability IS NOT NULL AND CAST(probability AS VARCHAR) NOT IN ('nan', '-nan')
), c AS (
  SELECT m, p, count(*) FILTER (WHERE outcome = 1) AS pos, count(*) FILTER (WHERE outcome = 0) AS neg FROM r GROUP BY m, p
), t AS (
  SELECT *, sum(neg) OVER w - neg / 2 AS neg_below, n1 - sum(pos) OVER w + pos / 2 AS pos_above
  FROM (SELECT *, sum(pos) OVER (PARTITION BY m) AS n1, sum(neg) OVER (PARTITION BY m) AS n0 FROM c)
  WINDOW w AS (PARTITION BY m ORDER BY p)
), a AS (
  SELECT m, CASE WHEN max(n1) > 0 AND max(n0) > 0 THEN sum(pos * neg_below) / max(n1) / max(n0) END AS auc FROM t GROUP BY m
), d AS (
  SELECT r.m, r.user_id, sum(CASE WHEN outcome = 1 THEN (neg_below / n0 - auc) / n1 ELSE (pos_above / n1 - auc) / n0 END) AS d
  FROM r JOIN t ON t.m = r.m AND t.p = r.p JOIN a ON a.m = r.m GROUP BY r.m, r.user_id
), u AS (
  SELECT a.m, sqrt(sum((coalesce(d.d, 0) - coalesce(b.d, 0)) ** 2)) AS se
  FROM a CROSS JOIN (SELECT DISTINCT user_id FROM r) x
  LEFT JOIN d ON d.m = a.m AND d.user_id = x.user_id LEFT JOIN d b ON b.m = 'magnitude_v1' AND b.user_id = x.user_id
  GROUP BY a.m
), f AS (
  SELECT l.m AS model_version, a.auc - b.auc AS uplift, CASE WHEN a.auc - b.auc IS NOT NULL THEN se END AS uplift_se
  FROM (SELECT DISTINCT model_version AS m FROM score_log) l LEFT JOIN a ON a.m = l.m LEFT JOIN u ON u.m = l.m
  LEFT JOIN a b ON b.m = 'magnitude_v1'
)
SELECT *, uplift - 1.96 * uplift_se AS ci_low, uplift + 1.96 * uplift_se AS ci_high,
       abs(uplift) > 1.96 * uplift_se AS significant
FROM f
