-- Approved and rejected requests per day of arrival.
SELECT CAST(r.received_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS scored,
       CAST(count(*) FILTER (WHERE s.decision = 'LOAN REJECTED (High Risk)') AS BIGINT) AS rejected,
       CAST(count(*) FILTER (WHERE s.decision <> 'LOAN REJECTED (High Risk)') AS BIGINT) AS approved,
       count(*) FILTER (WHERE s.decision = 'LOAN REJECTED (High Risk)') / count(*) AS reject_share
FROM {{score_loan_requests}} s
JOIN (SELECT DISTINCT request_id, received_at FROM loan_requests) r USING (request_id)
WHERE s.status = 200 GROUP BY 1
