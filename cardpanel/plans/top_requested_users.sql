-- Ten most requested ids per day, ties by id.
SELECT day, CAST(rank AS INTEGER) AS rank, user_id, requests FROM (
  SELECT day, user_id, requests,
         row_number() OVER (PARTITION BY day ORDER BY requests DESC, user_id) AS rank
  FROM (SELECT CAST(received_at AS DATE) AS day, user_id, CAST(count(*) AS BIGINT) AS requests
        FROM (SELECT DISTINCT * FROM loan_requests)
        WHERE user_id IS NOT NULL AND user_id <> '' GROUP BY 1, 2)
) WHERE rank <= 10
