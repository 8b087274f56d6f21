WITH cur AS (
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY update_ts DESC NULLS LAST, discipline_code ASC NULLS LAST, title ASC NULLS LAST, description ASC NULLS LAST, status ASC NULLS LAST) AS rn FROM discipline_history)
WHERE rn = 1
)
SELECT status, CAST(count(*) AS BIGINT) AS disciplines,
       CAST(sum(CASE WHEN description IS NOT NULL AND description <> '' THEN 1 ELSE 0 END) AS BIGINT) AS filled,
       CAST(sum(CASE WHEN description IS NOT NULL AND description <> '' THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS share
FROM cur GROUP BY status
