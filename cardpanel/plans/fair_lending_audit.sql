-- Approval shares of groups of applicants, overall and among those who never defaulted.
WITH r AS (
  SELECT DISTINCT s.request_id, s.user_id, s.decision LIKE 'LOAN APPROVED%' AS ok, q.sex, q.education, q.marriage, q.age
  FROM {{score_loan_requests}} s JOIN loan_requests q ON q.request_id = s.request_id WHERE s.status = 200
), good AS (
  SELECT CAST(id AS VARCHAR) AS user_id FROM accounts WHERE id >= 0
  GROUP BY id HAVING max(default_payment_next_month) = 0
), g AS (
  SELECT 'sex' AS attribute, CAST(sex AS VARCHAR) AS v, * FROM r
  UNION ALL SELECT 'education', CAST(education AS VARCHAR), * FROM r
  UNION ALL SELECT 'marriage', CAST(marriage AS VARCHAR), * FROM r
  UNION ALL SELECT 'age', CAST(CAST(floor(age / 10.0) * 10 AS BIGINT) AS VARCHAR), * FROM r
), t AS (
  SELECT attribute, coalesce(v, 'missing') AS group_value, count(*) AS requests, count(*) FILTER (WHERE ok) AS approved,
         count(good.user_id) AS good_requests, count(good.user_id) FILTER (WHERE ok) AS good_approved
  FROM g LEFT JOIN good ON good.user_id = g.user_id GROUP BY ALL
)
SELECT attribute, group_value, requests, approved, approved / requests AS approval_share,
       approved / requests / nullif(max(approved / requests) OVER (PARTITION BY attribute), 0) AS impact_ratio,
       good_requests, good_approved / nullif(good_requests, 0) AS good_approval_share
FROM t
