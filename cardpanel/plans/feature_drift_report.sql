-- PSI of each published feature, before against after 2026-06-15.
WITH u AS (SELECT DISTINCT * FROM feature_updates),
l AS (
  SELECT 'feat_max_late_streak' AS g, published_at, CAST(feat_max_late_streak AS DOUBLE) AS v FROM u
  UNION ALL SELECT 'feat_pay_velocity', published_at, feat_pay_velocity FROM u
  UNION ALL SELECT 'critical_utilization_count', published_at, CAST(critical_utilization_count AS DOUBLE) FROM u
), e AS (SELECT g, v FROM l WHERE v IS NOT NULL AND published_at < TIMESTAMP '2026-06-15 00:00:00'),
a AS (SELECT g, v FROM l WHERE v IS NOT NULL AND published_at >= TIMESTAMP '2026-06-15 00:00:00'),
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
), psi AS (
  SELECT g, sum((CASE WHEN sa = 0 THEN 0.0001 ELSE sa END - CASE WHEN se = 0 THEN 0.0001 ELSE se END)
               * ln(CASE WHEN sa = 0 THEN 0.0001 ELSE sa END / CASE WHEN se = 0 THEN 0.0001 ELSE se END)) AS psi
  FROM shares GROUP BY g
)
SELECT f.g AS feature, CAST(coalesce(en.n, 0) AS BIGINT) AS expected_rows,
       CAST(coalesce(an.n, 0) AS BIGINT) AS actual_rows, psi.psi,
       CASE WHEN psi.psi IS NULL THEN NULL WHEN psi.psi < 0.1 THEN 'GREEN (Stable)'
            WHEN psi.psi < 0.25 THEN 'YELLOW (Minor Drift)'
            ELSE 'RED (Major Drift - RETRAIN NEEDED!)' END AS status
FROM (VALUES ('feat_max_late_streak'), ('feat_pay_velocity'), ('critical_utilization_count')) f(g)
LEFT JOIN en ON en.g = f.g LEFT JOIN an ON an.g = f.g LEFT JOIN psi ON psi.g = f.g
