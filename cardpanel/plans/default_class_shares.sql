-- Count and share of each sheet label.
SELECT CAST(default_payment_next_month AS INTEGER) AS label, CAST(count(*) AS BIGINT) AS count,
       count(*) / sum(count(*)) OVER () AS share
FROM accounts WHERE default_payment_next_month IS NOT NULL GROUP BY 1
