-- The ten sheet columns with the most zeros.
WITH a AS (SELECT COLUMNS(*)::DOUBLE FROM accounts), l AS (
  SELECT * FROM a UNPIVOT INCLUDE NULLS (value FOR "column" IN (COLUMNS(*)))
), z AS (
  SELECT "column", CAST(count(*) FILTER (WHERE value = 0) AS BIGINT) AS zeros FROM l GROUP BY "column"
)
SELECT "column", zeros, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY zeros DESC, "column") AS rank FROM z
) WHERE rank <= 10
