-- Distinct requests per day and lookup status.
SELECT CAST(received_at AS DATE) AS day, status, CAST(count(*) AS BIGINT) AS requests
FROM {{request_lookups}} GROUP BY 1, 2
