WITH cu AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY fak_id ORDER BY update_ts DESC NULLS LAST, fak_title ASC NULLS LAST, wp_list ASC NULLS LAST) AS rn FROM unit_history)
WHERE rn = 1),
cp AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY update_ts DESC NULLS LAST, academic_plan_in_field_of_study ASC NULLS LAST, wp_in_academic_plan ASC NULLS LAST) AS rn FROM plan_history)
WHERE rn = 1),
unit_codes AS (SELECT DISTINCT unnest(CASE WHEN regexp_matches(wp_list, '^\s*\[') AND json_valid(wp_list) THEN from_json(wp_list, '["JSON"]') END)->>'discipline_code' AS code FROM cu),
listed AS (
  SELECT id AS plan_id, TRY_CAST(e->>'id' AS BIGINT) AS wp_id, e->>'discipline_code' AS discipline_code
  FROM (SELECT id, unnest(CASE WHEN regexp_matches(wp_in_academic_plan, '^\s*\[') AND json_valid(wp_in_academic_plan) THEN from_json(wp_in_academic_plan, '["JSON"]') END) AS e FROM cp)
)
SELECT wp_id, discipline_code, CAST(count(DISTINCT plan_id) AS BIGINT) AS plans
FROM listed
WHERE wp_id IS NOT NULL
  AND (discipline_code IS NULL OR discipline_code NOT IN (SELECT code FROM unit_codes WHERE code IS NOT NULL))
GROUP BY wp_id, discipline_code
