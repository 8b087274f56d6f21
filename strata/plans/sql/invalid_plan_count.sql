WITH plans AS (
  SELECT ap_isu_id AS app_isu_id, on_check, laboriousness,
         TRY_CAST(f->>'year' AS INTEGER) AS year, substr(f->>'qualification', 1, 20) AS qualification,
         update_ts
  FROM (SELECT *, unnest(CASE WHEN regexp_matches(academic_plan_in_field_of_study, '^\s*\[') AND json_valid(academic_plan_in_field_of_study) THEN from_json(academic_plan_in_field_of_study, '["JSON"]') END) AS f FROM detail_history)
)
SELECT CAST(coalesce(sum(CASE WHEN NOT coalesce(((laboriousness = 240 AND qualification = 'bachelor') OR (laboriousness = 120 AND qualification = 'master')), false) THEN 1 ELSE 0 END), 0) AS BIGINT) AS invalid_count,
       CAST(count(*) AS BIGINT) AS total_count,
       CAST(sum(CASE WHEN NOT coalesce(((laboriousness = 240 AND qualification = 'bachelor') OR (laboriousness = 120 AND qualification = 'master')), false) THEN 1 ELSE 0 END) AS DOUBLE) / nullif(count(*), 0) AS ratio
FROM plans WHERE year = 2023
