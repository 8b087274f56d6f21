WITH v AS (
  SELECT status, lag(status) OVER w AS from_status, row_number() OVER w AS version_no
  FROM (SELECT DISTINCT * FROM discipline_history WHERE update_ts IS NOT NULL)
  WINDOW w AS (PARTITION BY id ORDER BY update_ts ASC NULLS LAST, discipline_code ASC NULLS LAST, title ASC NULLS LAST, description ASC NULLS LAST, status ASC NULLS LAST)
)
SELECT from_status, status AS to_status, CAST(count(*) AS BIGINT) AS transitions
FROM v WHERE version_no > 1 GROUP BY from_status, status
