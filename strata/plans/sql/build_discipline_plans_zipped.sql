WITH arrays AS (
  SELECT id, CASE WHEN regexp_matches(wp_in_academic_plan, '^\s*\[') AND json_valid(wp_in_academic_plan) THEN from_json(wp_in_academic_plan, '["JSON"]') END AS wps, CASE WHEN regexp_matches(academic_plan_in_field_of_study, '^\s*\[') AND json_valid(academic_plan_in_field_of_study) THEN from_json(academic_plan_in_field_of_study, '["JSON"]') END AS fields
  FROM plan_history
),
zipped AS (
  SELECT a.id, TRY_CAST(a.wps[k]->>'id' AS BIGINT) AS wp_id,
         TRY_CAST(a.fields[k]->>'ap_isu_id' AS BIGINT) AS pair_up
  FROM arrays a,
       range(1, greatest(coalesce(len(a.wps), 0), coalesce(len(a.fields), 0)) + 1) AS t(k)
),
kept AS (SELECT id, wp_id FROM zipped WHERE wp_id IS NOT NULL AND pair_up IS NOT NULL),
expanded AS (
  SELECT id, TRY_CAST(f->>'ap_isu_id' AS BIGINT) AS up_id
  FROM (SELECT id, unnest(fields) AS f FROM arrays)
),
zipped_links AS (
  SELECT k.wp_id, x.up_id, CAST(count(*) AS BIGINT) AS links
  FROM kept k JOIN expanded x ON k.id = x.id
  GROUP BY k.wp_id, x.up_id
)
SELECT * FROM zipped_links
