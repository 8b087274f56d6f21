WITH states AS (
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
),
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT d.*, row_number() OVER (PARTITION BY d.wp_id ORDER BY update_ts DESC NULLS FIRST, discipline_code ASC NULLS LAST, wp_title ASC NULLS LAST, wp_status ASC NULLS LAST, unit_id ASC NULLS LAST, wp_description ASC NULLS LAST) AS rn
    FROM disciplines d)
  WHERE rn = 1
),
bridge AS (
  SELECT DISTINCT wp_id, editor_id FROM (
    SELECT TRY_CAST(e->>'id' AS BIGINT) AS wp_id,
           TRY_CAST(unnest(CASE WHEN json_type(e->'editors') = 'ARRAY'
                                THEN from_json(e->'editors', '["JSON"]') END)->>'id' AS BIGINT) AS editor_id
    FROM unit_elements)
  WHERE wp_id IS NOT NULL AND editor_id IS NOT NULL
)
SELECT b.editor_id, CAST(count(*) AS BIGINT) AS disciplines,
       CAST(count(*) FILTER (WHERE k.wp_description <> '') AS BIGINT) AS filled,
       CAST(count(*) FILTER (WHERE k.wp_description <> '') AS DOUBLE) / count(*) AS share
FROM kept k JOIN bridge b ON k.wp_id = b.wp_id
GROUP BY b.editor_id
