-- Mann-Whitney ROC-AUC per model and sample, with average ranks for ties.
WITH s AS (
  SELECT model_version, sample, probability AS p, outcome FROM score_log
  WHERE probability IS NOT NULL AND NOT (CAST(probability AS VARCHAR) IN ('nan', '-nan')) AND outcome IS NOT NULL
), r AS (
  SELECT *, rank() OVER (PARTITION BY model_version, sample ORDER BY p)
            + (count(*) OVER (PARTITION BY model_version, sample, p) - 1) / 2.0 AS rk
  FROM s
)
SELECT model_version, sample, count(*) AS n,
       CASE WHEN count(*) FILTER (WHERE outcome = 1) > 0 AND count(*) FILTER (WHERE outcome = 0) > 0
            THEN (sum(rk) FILTER (WHERE outcome = 1)
                  - count(*) FILTER (WHERE outcome = 1) * (count(*) FILTER (WHERE outcome = 1) + 1) / 2.0)
                 / (count(*) FILTER (WHERE outcome = 1) * count(*) FILTER (WHERE outcome = 0)) END AS auc
FROM r GROUP BY model_version, sample
