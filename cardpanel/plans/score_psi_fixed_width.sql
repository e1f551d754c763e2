-- PSI of live against training scores on ten equal-width percent buckets.
WITH s AS (
  SELECT model_version AS g, sample, probability * 100 AS v FROM score_log
  WHERE probability IS NOT NULL AND NOT (CAST(probability AS VARCHAR) IN ('nan', '-nan'))
), e AS (SELECT g, v, CASE WHEN v >= 0 AND v <= 100 THEN least(CAST(floor(v / 10) AS INTEGER), 9) END AS b
         FROM s WHERE sample = 'train'),
a AS (SELECT g, v, CASE WHEN v >= 0 AND v <= 100 THEN least(CAST(floor(v / 10) AS INTEGER), 9) END AS b
      FROM s WHERE sample = 'live'),
an AS (SELECT g, count(*) AS n FROM a GROUP BY g),
en AS (SELECT g, count(*) AS n FROM e GROUP BY g),
ac AS (SELECT g, b, count(*) AS c FROM a WHERE b IS NOT NULL GROUP BY ALL),
ec AS (SELECT g, b, count(*) AS c FROM e WHERE b IS NOT NULL GROUP BY ALL),
shares AS (
  SELECT an.g, t.b, coalesce(ac.c, 0) / an.n AS sa, coalesce(ec.c, 0) / en.n AS se
  FROM an JOIN en USING (g) CROSS JOIN range(0, 10) t(b)
  LEFT JOIN ac ON ac.g = an.g AND ac.b = t.b
  LEFT JOIN ec ON ec.g = an.g AND ec.b = t.b
), psi AS (
  SELECT g, sum((CASE WHEN sa = 0 THEN 0.0001 ELSE sa END - CASE WHEN se = 0 THEN 0.0001 ELSE se END)
               * ln(CASE WHEN sa = 0 THEN 0.0001 ELSE sa END / CASE WHEN se = 0 THEN 0.0001 ELSE se END)) AS psi
  FROM shares GROUP BY g
)
SELECT m.model_version, psi.psi
FROM (SELECT DISTINCT model_version FROM score_log) m LEFT JOIN psi ON psi.g = m.model_version
