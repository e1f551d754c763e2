-- Pearson correlations of row average bill, bill spread, average payment and the label.
WITH r AS (
  SELECT list_avg(list_filter([bill_amt1, bill_amt2, bill_amt3, bill_amt4, bill_amt5, bill_amt6],
                              lambda x: x IS NOT NULL)) AS x1,
         list_stddev_samp(list_filter([bill_amt1, bill_amt2, bill_amt3, bill_amt4, bill_amt5, bill_amt6],
                                      lambda x: x IS NOT NULL)) AS x2,
         list_avg(list_filter([pay_amt1, pay_amt2, pay_amt3, pay_amt4, pay_amt5, pay_amt6],
                              lambda x: x IS NOT NULL)) AS x3,
         CAST(default_payment_next_month AS DOUBLE) AS x4
  FROM accounts
), l AS (
  SELECT 1 AS i, x1 AS v, x1 AS w1, x2 AS w2, x3 AS w3, x4 AS w4 FROM r
  UNION ALL SELECT 2, x2, x1, x2, x3, x4 FROM r
  UNION ALL SELECT 3, x3, x1, x2, x3, x4 FROM r
  UNION ALL SELECT 4, x4, x1, x2, x3, x4 FROM r
), p AS (
  SELECT i, j, CASE WHEN regr_count(v, w) >= 2 AND regr_sxx(v, w) > 0 AND regr_syy(v, w) > 0
                    THEN CASE WHEN i = j THEN 1.0 ELSE regr_sxy(v, w) / sqrt(regr_sxx(v, w) * regr_syy(v, w)) END
               END AS corr
  FROM (SELECT i, 1 AS j, v, w1 AS w FROM l UNION ALL SELECT i, 2, v, w2 FROM l
        UNION ALL SELECT i, 3, v, w3 FROM l UNION ALL SELECT i, 4, v, w4 FROM l)
  GROUP BY i, j
), names AS (
  SELECT * FROM (VALUES (1, 'avg_bill'), (2, 'std_bill'), (3, 'avg_pay'), (4, 'default_payment_next_month')) t(k, name)
)
SELECT a.name AS col_a, b.name AS col_b, p.corr
FROM p JOIN names a ON a.k = p.i JOIN names b ON b.k = p.j
