-- Box-plot numbers of the row average bill per label.
WITH r AS (
  SELECT default_payment_next_month AS label,
         list_avg(list_filter([bill_amt1, bill_amt2, bill_amt3, bill_amt4, bill_amt5, bill_amt6],
                              lambda x: x IS NOT NULL)) AS v
  FROM accounts
), k AS (SELECT * FROM r WHERE label IS NOT NULL AND v IS NOT NULL),
q AS (
  SELECT label, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
         quantile_cont(v, 0.75) AS q3
  FROM k GROUP BY label
)
SELECT CAST(q.label AS INTEGER) AS label, CAST(q.n AS BIGINT) AS n, q.q1, q.median, q.q3,
       q.q3 - q.q1 AS iqr,
       min(k.v) FILTER (WHERE k.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(k.v) FILTER (WHERE k.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       CAST(count(*) FILTER (WHERE k.v < q.q1 - 1.5 * (q.q3 - q.q1)
                               OR k.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT) AS outliers
FROM q JOIN k ON k.label = q.label
GROUP BY q.label, q.n, q.q1, q.median, q.q3
