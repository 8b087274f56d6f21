WITH pair_rows AS (
  SELECT CASE WHEN regexp_matches(wp_in_academic_plan, '^\s*\[') AND json_valid(wp_in_academic_plan) THEN from_json(wp_in_academic_plan, '["JSON"]') END AS wps, CASE WHEN regexp_matches(academic_plan_in_field_of_study, '^\s*\[') AND json_valid(academic_plan_in_field_of_study) THEN from_json(academic_plan_in_field_of_study, '["JSON"]') END AS fields
  FROM plan_history
),
d_side AS (SELECT wps, fields, TRY_CAST(unnest(wps)->>'id' AS BIGINT) AS wp_id FROM pair_rows),
pairs AS (
  SELECT DISTINCT wp_id, TRY_CAST(unnest(fields)->>'ap_isu_id' AS BIGINT) AS up_id FROM d_side
),
all_pairs AS (SELECT wp_id, up_id FROM pairs WHERE wp_id IS NOT NULL AND up_id IS NOT NULL)
SELECT * FROM all_pairs
