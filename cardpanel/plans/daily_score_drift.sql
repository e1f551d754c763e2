-- Daily PSI of live scores against all training scores per model.
WITH s AS (
  SELECT model_version, sample, scored_at, probability AS v FROM score_log
  WHERE probability IS NOT NULL AND NOT (CAST(probability AS VARCHAR) IN ('nan', '-nan'))
), e AS (SELECT model_version AS g, v FROM s WHERE sample = 'train'),
a AS (SELECT model_version AS g, CAST(scored_at AS DATE) AS day, v FROM s WHERE sample = 'live'),
edges AS (
  SELECT g, list_transform(quantile_cont(v, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]),
                           lambda x: round(x, 10)) AS ed
  FROM e GROUP BY g
), eb AS (
  SELECT e.g, CASE WHEN v >= ed[1] AND v <= ed[11]
                   THEN least(len(list_filter(ed, lambda x: x <= v)), 10) - 1 END AS b
  FROM e JOIN edges USING (g)
), ab AS (
  SELECT a.g, a.day, CASE WHEN v >= ed[1] AND v <= ed[11]
                          THEN least(len(list_filter(ed, lambda x: x <= v)), 10) - 1 END AS b
  FROM a JOIN edges USING (g)
), an AS (SELECT g, day, count(*) AS n_a FROM a GROUP BY g, day),
en AS (SELECT g, count(*) AS n_e FROM e GROUP BY g),
ac AS (SELECT g, day, b, count(*) AS c FROM ab WHERE b IS NOT NULL GROUP BY ALL),
ec AS (SELECT g, b, count(*) AS c FROM eb WHERE b IS NOT NULL GROUP BY ALL),
shares AS (
  SELECT an.g, an.day, an.n_a, t.b,
         coalesce(ac.c, 0) / an.n_a AS sa, coalesce(ec.c, 0) / en.n_e AS se, en.n_e
  FROM an CROSS JOIN range(0, 10) t(b)
  LEFT JOIN ac ON ac.g = an.g AND ac.day = an.day AND ac.b = t.b
  LEFT JOIN ec ON ec.g = an.g AND ec.b = t.b
  LEFT JOIN en ON en.g = an.g
), psi AS (
  SELECT g, day, any_value(n_a) AS n_a,
         CASE WHEN any_value(n_e) IS NOT NULL THEN
           sum((CASE WHEN sa = 0 THEN 0.0001 ELSE sa END - CASE WHEN se = 0 THEN 0.0001 ELSE se END)
               * ln(CASE WHEN sa = 0 THEN 0.0001 ELSE sa END / CASE WHEN se = 0 THEN 0.0001 ELSE se END)) END AS psi
  FROM shares GROUP BY g, day
)
SELECT g AS model_version, day, CAST(n_a AS BIGINT) AS rows, psi,
       CASE WHEN psi IS NULL THEN NULL WHEN psi < 0.1 THEN 'GREEN (Stable)'
            WHEN psi < 0.25 THEN 'YELLOW (Minor Drift)'
            ELSE 'RED (Major Drift - RETRAIN NEEDED!)' END AS status
FROM psi
