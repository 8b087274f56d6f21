WITH current_details AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY update_ts DESC NULLS LAST,
      ap_isu_id ASC NULLS LAST, on_check ASC NULLS LAST, laboriousness ASC NULLS LAST,
      academic_plan_in_field_of_study ASC NULLS LAST) AS rn
    FROM detail_history) WHERE rn = 1
), current_rows AS (
  SELECT ap_isu_id AS app_isu_id, on_check, laboriousness,
         TRY_CAST(f->>'year' AS INTEGER) AS year, substr(f->>'qualification', 1, 20) AS qualification,
         update_ts
  FROM (SELECT *, unnest(CASE WHEN regexp_matches(academic_plan_in_field_of_study, '^\s*\[') AND json_valid(academic_plan_in_field_of_study) THEN from_json(academic_plan_in_field_of_study, '["JSON"]') END) AS f FROM current_details)
)
SELECT qualification, laboriousness, CAST(count(*) AS BIGINT) AS plan_rows
FROM current_rows GROUP BY qualification, laboriousness
