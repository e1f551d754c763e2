-- Long panel of the kept sheet accounts: six positions per account.
WITH d AS (SELECT DISTINCT * FROM accounts),
keep AS (
  SELECT id FROM d GROUP BY id
  HAVING count(*) = 1 AND max(default_payment_next_month) IN (0, 1)
)
SELECT CAST(id AS BIGINT) AS user_id, CAST(k - 1 AS TINYINT) AS month_idx,
       CAST(CASE k WHEN 1 THEN bill_amt1 WHEN 2 THEN bill_amt2 WHEN 3 THEN bill_amt3
                   WHEN 4 THEN bill_amt4 WHEN 5 THEN bill_amt5 ELSE bill_amt6 END AS DOUBLE) AS bill_amt,
       CAST(CASE k WHEN 1 THEN pay_amt1 WHEN 2 THEN pay_amt2 WHEN 3 THEN pay_amt3
                   WHEN 4 THEN pay_amt4 WHEN 5 THEN pay_amt5 ELSE pay_amt6 END AS DOUBLE) AS pay_amt,
       CAST(default_payment_next_month AS TINYINT) AS is_default
FROM d JOIN keep USING (id) CROSS JOIN range(1, 7) t(k)
