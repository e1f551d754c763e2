-- Sheet ids held back from ingest, with the reason.
WITH d AS (SELECT DISTINCT * FROM accounts)
SELECT id,
       CASE WHEN count(*) > 1 THEN 'conflicting_rows' ELSE 'bad_label' END AS reason,
       CAST(count(*) AS BIGINT) AS rows
FROM d GROUP BY id
HAVING count(*) > 1 OR max(default_payment_next_month) IS NULL
    OR max(default_payment_next_month) NOT IN (0, 1)
