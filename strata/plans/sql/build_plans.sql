WITH plans AS (
  SELECT ap_isu_id AS app_isu_id, on_check, laboriousness,
         TRY_CAST(f->>'year' AS INTEGER) AS year, substr(f->>'qualification', 1, 20) AS qualification,
         update_ts
  FROM (SELECT *, unnest(CASE WHEN regexp_matches(academic_plan_in_field_of_study, '^\s*\[') AND json_valid(academic_plan_in_field_of_study) THEN from_json(academic_plan_in_field_of_study, '["JSON"]') END) AS f FROM detail_history)
)
SELECT * FROM plans
