-- Test and live AUC and live drift per model.
WITH auc AS {{score_auc}},
live AS (
  SELECT model_version, psi AS live_psi FROM (
    WITH s AS (
      SELECT model_version, sample, probability AS v FROM score_log
      WHERE probability IS NOT NULL AND NOT (CAST(probability AS VARCHAR) IN ('nan', '-nan'))
    ), e AS (SELECT model_version AS g, v FROM s WHERE sample = 'train'),
    a AS (SELECT model_version AS g, v FROM s WHERE sample = 'live'),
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
    ), an AS (SELECT g, count(*) AS n FROM a GROUP BY g),
    en AS (SELECT g, count(*) AS n FROM e GROUP BY g),
    ac AS (SELECT g, b, count(*) AS c FROM ab WHERE b IS NOT NULL GROUP BY ALL),
    ec AS (SELECT g, b, count(*) AS c FROM eb WHERE b IS NOT NULL GROUP BY ALL),
    shares AS (
      SELECT an.g, t.b, coalesce(ac.c, 0) / an.n AS sa, coalesce(ec.c, 0) / en.n AS se
      FROM an JOIN en USING (g) CROSS JOIN range(0, 10) t(b)
      LEFT JOIN ac ON ac.g = an.g AND ac.b = t.b
      LEFT JOIN ec ON ec.g = an.g AND ec.b = t.b
    )
    SELECT g AS model_version,
           sum((CASE WHEN sa = 0 THEN 0.0001 ELSE sa END - CASE WHEN se = 0 THEN 0.0001 ELSE se END)
               * ln(CASE WHEN sa = 0 THEN 0.0001 ELSE sa END / CASE WHEN se = 0 THEN 0.0001 ELSE se END)) AS psi
    FROM shares GROUP BY g)
)
SELECT m.model_version,
       CAST(coalesce(t.n, 0) AS BIGINT) AS n_test, t.auc AS test_auc,
       CAST(coalesce(l.n, 0) AS BIGINT) AS n_live_labelled, l.auc AS live_auc,
       live.live_psi,
       CASE WHEN live.live_psi IS NULL THEN NULL WHEN live.live_psi < 0.1 THEN 'GREEN (Stable)'
            WHEN live.live_psi < 0.25 THEN 'YELLOW (Minor Drift)'
            ELSE 'RED (Major Drift - RETRAIN NEEDED!)' END AS live_status
FROM (SELECT DISTINCT model_version FROM score_log) m
LEFT JOIN auc t ON t.model_version = m.model_version AND t.sample = 'test'
LEFT JOIN auc l ON l.model_version = m.model_version AND l.sample = 'live'
LEFT JOIN live ON live.model_version = m.model_version
