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
),
qualifying AS (
  SELECT m.* FROM discipline_markup m
  WHERE (m.prerequisites = '[]' OR m.outcomes = '[]')
    AND m.id IN (SELECT b.wp_id FROM zipped_links b
                 WHERE b.up_id IN (SELECT id FROM plan_intake WHERE selection_year = '2022'))
),
states AS (
  SELECT CAST(row_number() OVER (ORDER BY cop_state ASC NULLS LAST) AS INTEGER) AS id,
         cop_state,
         CASE cop_state WHEN 'AC' THEN 'одобрено' WHEN 'AR' THEN 'архив'
                        WHEN 'EX' THEN 'на экспертизе' WHEN 'RE' THEN 'на доработке'
                        ELSE 'в работе' END AS state_name
  FROM (SELECT DISTINCT e->>'status' AS cop_state
        FROM (SELECT unnest(CASE WHEN regexp_matches(wp_in_academic_plan, '^\s*\[') AND json_valid(wp_in_academic_plan) THEN from_json(wp_in_academic_plan, '["JSON"]') END) AS e FROM plan_history))
),
plan_elements AS (
  SELECT update_ts, unnest(CASE WHEN regexp_matches(wp_in_academic_plan, '^\s*\[') AND json_valid(wp_in_academic_plan) THEN from_json(wp_in_academic_plan, '["JSON"]') END) AS e FROM plan_history
),
left_side AS (
  SELECT DISTINCT TRY_CAST(e->>'id' AS BIGINT) AS wp_id, e->>'discipline_code' AS discipline_code,
         e->>'description' AS wp_description, e->>'status' AS status, update_ts
  FROM plan_elements
),
unit_elements AS (
  SELECT fak_id, unnest(CASE WHEN regexp_matches(wp_list, '^\s*\[') AND json_valid(wp_list) THEN from_json(wp_list, '["JSON"]') END) AS e FROM unit_history
),
right_side AS (
  SELECT DISTINCT fak_id AS unit_id, e->>'title' AS wp_title, e->>'discipline_code' AS unit_code
  FROM unit_elements WHERE e->>'discipline_code' IS NOT NULL
),
disciplines AS (
  SELECT DISTINCT l.wp_id, l.discipline_code, r.wp_title, s.id AS wp_status, r.unit_id,
         l.wp_description, l.update_ts
  FROM left_side l
  LEFT JOIN right_side r ON l.discipline_code = r.unit_code
  LEFT JOIN states s ON l.status = s.cop_state
)
SELECT DISTINCT discipline_code FROM qualifying
WHERE id NOT IN (SELECT wp_id FROM disciplines WHERE wp_status = 4)
