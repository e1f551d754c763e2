-- Per-column count, mean, sample std, min, interpolated quartiles and max of the sheet.
WITH a AS (SELECT COLUMNS(*)::DOUBLE FROM accounts), l AS (
  SELECT * FROM a UNPIVOT INCLUDE NULLS (value FOR "column" IN (COLUMNS(*)))
)
SELECT "column", CAST(count(value) AS BIGINT) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM l GROUP BY "column"
