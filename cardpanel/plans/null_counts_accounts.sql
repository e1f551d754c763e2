-- Missing values per sheet column.
WITH a AS (SELECT COLUMNS(*)::DOUBLE FROM accounts), l AS (
  SELECT * FROM a UNPIVOT INCLUDE NULLS (value FOR "column" IN (COLUMNS(*)))
)
SELECT "column", CAST(count(*) FILTER (WHERE value IS NULL OR (CAST(value AS VARCHAR) IN ('nan', '-nan'))) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows
FROM l GROUP BY "column"
