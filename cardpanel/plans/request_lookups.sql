-- Distinct requests with their lookup status and stored record.
SELECT r.*, o.fields,
       CASE WHEN r.user_id IS NULL OR r.user_id = '' THEN 400
            WHEN o.record_key IS NULL THEN 404 ELSE 200 END AS status
FROM (SELECT DISTINCT * FROM loan_requests) r
LEFT JOIN online_records o ON o.record_key = 'customer:' || r.user_id
