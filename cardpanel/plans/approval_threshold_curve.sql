-- Approved test applicants and their defaults at every possible score threshold.
WITH t AS (
  SELECT model_version, probability, outcome FROM score_log
  WHERE sample = 'test' AND probability IS NOT NULL AND CAST(probability AS VARCHAR) <> 'nan' AND outcome IS NOT NULL
), c AS (
  SELECT model_version, probability AS threshold, count(*) AS n, count(*) FILTER (outcome = 1) AS d
  FROM t GROUP BY ALL
), r AS (
  SELECT model_version, threshold, CAST(sum(n) OVER w AS BIGINT) AS approved, CAST(sum(d) OVER w AS BIGINT) AS approved_defaults,
         sum(n) OVER (PARTITION BY model_version) AS total
  FROM c WINDOW w AS (PARTITION BY model_version ORDER BY threshold)
)
SELECT model_version, threshold, approved, approved_defaults, approved / total AS approval_share,
       approved_defaults / approved AS default_rate
FROM r
