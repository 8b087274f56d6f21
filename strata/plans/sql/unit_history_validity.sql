SELECT fak_id,
       CAST(row_number() OVER w AS INTEGER) AS version_no,
       update_ts AS valid_from,
       lead(update_ts) OVER w AS valid_to,
       lead(1) OVER w IS NULL AS is_current
FROM (SELECT DISTINCT * FROM unit_history WHERE update_ts IS NOT NULL)
WINDOW w AS (PARTITION BY fak_id ORDER BY update_ts ASC NULLS LAST, fak_title ASC NULLS LAST, wp_list ASC NULLS LAST)
