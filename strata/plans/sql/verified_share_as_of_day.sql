WITH days AS (SELECT DISTINCT CAST(update_ts AS DATE) AS day FROM detail_history WHERE update_ts IS NOT NULL),
state AS (
  SELECT d.day, h.*,
         row_number() OVER (PARTITION BY d.day, h.id ORDER BY h.update_ts DESC, h.ap_isu_id ASC NULLS LAST,
           h.on_check ASC NULLS LAST, h.laboriousness ASC NULLS LAST,
           h.academic_plan_in_field_of_study ASC NULLS LAST) AS rn
  FROM days d JOIN detail_history h ON h.update_ts IS NOT NULL AND CAST(h.update_ts AS DATE) <= d.day
),
plan_rows AS (
  SELECT day, on_check, TRY_CAST(unnest(CASE WHEN regexp_matches(academic_plan_in_field_of_study, '^\s*\[') AND json_valid(academic_plan_in_field_of_study) THEN from_json(academic_plan_in_field_of_study, '["JSON"]') END)->>'year' AS INTEGER) AS year
  FROM state WHERE rn = 1
),
per_day AS (
  SELECT day,
         CAST(count(*) FILTER (WHERE year = 2023) AS BIGINT) AS plan_rows,
         CAST(count(*) FILTER (WHERE year = 2023 AND on_check = 'verified') AS BIGINT) AS verified_rows
  FROM plan_rows GROUP BY day
)
SELECT strftime(d.day, '%Y-%m-%d') AS day, coalesce(p.plan_rows, 0) AS plan_rows,
       coalesce(p.verified_rows, 0) AS verified_rows,
       CAST(coalesce(p.verified_rows, 0) AS DOUBLE) / nullif(coalesce(p.plan_rows, 0), 0) AS ratio
FROM days d LEFT JOIN per_day p ON d.day = p.day
ORDER BY 1
