-- Models ranked by test AUC with uplift over the magnitude-only model.
WITH a AS (
  SELECT m.model_version, t.auc
  FROM (SELECT DISTINCT model_version FROM score_log) m
  LEFT JOIN {{score_auc}} t ON t.model_version = m.model_version AND t.sample = 'test'
), b AS (SELECT max(auc) AS base FROM a WHERE model_version = 'magnitude_v1')
SELECT model_version, auc, auc - base AS uplift, 100.0 * (auc - base) / base AS uplift_pct,
       CASE WHEN auc IS NOT NULL THEN CAST(rank() OVER (ORDER BY auc DESC NULLS LAST) AS INTEGER) END AS rank
FROM a CROSS JOIN b
