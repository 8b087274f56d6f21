SELECT id,
       CAST(row_number() OVER w AS INTEGER) AS version_no,
       status,
       update_ts AS valid_from,
       lead(update_ts) OVER w AS valid_to,
       lead(1) OVER w IS NULL AS is_current
FROM (SELECT DISTINCT * FROM discipline_history WHERE update_ts IS NOT NULL)
WINDOW w AS (PARTITION BY id ORDER BY update_ts ASC NULLS LAST, discipline_code ASC NULLS LAST, title ASC NULLS LAST, description ASC NULLS LAST, status ASC NULLS LAST)
