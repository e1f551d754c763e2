-- PSI of test scores against training scores per model, on training deciles.
WITH s AS (
  SELECT model_version, sample, probability AS v FROM score_log
  WHERE probability IS NOT NULL AND NOT (CAST(probability AS VARCHAR) IN ('nan', '-nan'))
), e AS (SELECT model_version AS g, v FROM s WHERE sample = 'train'),
a AS (SELECT model_version AS g, v FROM s WHERE sample = 'test'),
edges AS (
  SELECT g, list_transform(quantile_cont(v, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]),
                           lambda x: round(x, 10)) AS ed
  FROM e GROUP BY g
), eb AS (
  SELECT e.g, CASE WHEN v >= ed[1] AND v <= ed[11]
                   THEN least(len(list_filter(ed, lambda x: x <= v)), 10) - 1 END AS b
  FROM e JOIN edges USING (g)
), ab AS (
  SELECT a.g, CASE WHEN v >= ed[1] AND v <= ed[11]
                   THEN least(len(list_filter(ed, lambda x: x <= v)), 10) - 1 END AS b
  FROM a JOIN edges USING (g)
), grid AS (
  SELECT g, n_a, n_e, b FROM
    (SELECT g, count(*) AS n_a FROM a GROUP BY g)
    JOIN (SELECT g, count(*) AS n_e FROM e GROUP BY g) USING (g)
    CROSS JOIN range(0, 10) t(b)
), shares AS (
  SELECT grid.g, grid.b,
         coalesce((SELECT count(*) FROM ab WHERE ab.g = grid.g AND ab.b = grid.b), 0) / n_a AS sa,
         coalesce((SELECT count(*) FROM eb WHERE eb.g = grid.g AND eb.b = grid.b), 0) / n_e AS se
  FROM grid
), psi AS (
  SELECT g, sum((sa2 - se2) * ln(sa2 / se2)) AS psi FROM (
    SELECT g, CASE WHEN sa = 0 THEN 0.0001 ELSE sa END AS sa2,
              CASE WHEN se = 0 THEN 0.0001 ELSE se END AS se2 FROM shares)
  GROUP BY g
)
SELECT m.model_version, p.psi,
       CASE WHEN p.psi IS NULL THEN NULL WHEN p.psi < 0.1 THEN 'GREEN (Stable)'
            WHEN p.psi < 0.25 THEN 'YELLOW (Minor Drift)'
            ELSE 'RED (Major Drift - RETRAIN NEEDED!)' END AS status
FROM (SELECT DISTINCT model_version FROM score_log) m LEFT JOIN psi p ON p.g = m.model_version
