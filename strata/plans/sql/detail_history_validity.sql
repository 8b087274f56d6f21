SELECT id,
       CAST(row_number() OVER w AS INTEGER) AS version_no,
       on_check,
       update_ts AS valid_from,
       lead(update_ts) OVER w AS valid_to,
       lead(1) OVER w IS NULL AS is_current
FROM (SELECT DISTINCT * FROM detail_history WHERE update_ts IS NOT NULL)
WINDOW w AS (PARTITION BY id ORDER BY update_ts ASC NULLS LAST, ap_isu_id ASC NULLS LAST, on_check ASC NULLS LAST, laboriousness ASC NULLS LAST, academic_plan_in_field_of_study ASC NULLS LAST)
