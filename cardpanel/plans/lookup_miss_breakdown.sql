-- Failed lookups: sheet accounts missing from the store versus unknown ids.
SELECT CASE WHEN user_id IN (SELECT CAST(id AS VARCHAR) FROM accounts WHERE id >= 0)
            THEN 'known_account' ELSE 'unknown_id' END AS reason,
       CAST(count(*) AS BIGINT) AS requests, CAST(count(DISTINCT user_id) AS BIGINT) AS distinct_ids
FROM {{request_lookups}} WHERE status = 404 GROUP BY 1
