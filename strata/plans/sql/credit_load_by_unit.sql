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
arrays AS (
  SELECT id, CASE WHEN regexp_matches(wp_in_academic_plan, '^\s*\[') AND json_valid(wp_in_academic_plan) THEN from_json(wp_in_academic_plan, '["JSON"]') END AS wps, CASE WHEN regexp_matches(academic_plan_in_field_of_study, '^\s*\[') AND json_valid(academic_plan_in_field_of_study) THEN from_json(academic_plan_in_field_of_study, '["JSON"]') END AS fields
  FROM plan_history
),
bridge AS (
  SELECT DISTINCT wp_id, up_id
  FROM (SELECT TRY_CAST(wp->>'id' AS BIGINT) AS wp_id, TRY_CAST(unnest(fields)->>'ap_isu_id' AS BIGINT) AS up_id
        FROM (SELECT unnest(wps) AS wp, fields FROM arrays))
  WHERE wp_id IS NOT NULL AND up_id IS NOT NULL
),
plan_units AS (
  SELECT DISTINCT b.up_id, k.unit_id FROM bridge b JOIN kept k ON b.wp_id = k.wp_id
),
current_details AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY update_ts DESC NULLS LAST,
      ap_isu_id ASC NULLS LAST, on_check ASC NULLS LAST, laboriousness ASC NULLS LAST,
      academic_plan_in_field_of_study ASC NULLS LAST) AS rn
    FROM detail_history) WHERE rn = 1
),
current_rows AS (
  SELECT ap_isu_id AS app_isu_id, laboriousness,
         TRY_CAST(f->>'year' AS INTEGER) AS year, substr(f->>'qualification', 1, 20) AS qualification
  FROM (SELECT *, unnest(CASE WHEN regexp_matches(academic_plan_in_field_of_study, '^\s*\[') AND json_valid(academic_plan_in_field_of_study) THEN from_json(academic_plan_in_field_of_study, '["JSON"]') END) AS f FROM current_details)
)
SELECT p.unit_id, CAST(count(*) AS BIGINT) AS plan_rows,
       CAST(sum(CASE WHEN NOT coalesce(((r.laboriousness = 240 AND r.qualification = 'bachelor') OR (r.laboriousness = 120 AND r.qualification = 'master')), false) THEN 1 ELSE 0 END) AS BIGINT) AS invalid_rows,
       CAST(sum(CASE WHEN NOT coalesce(((r.laboriousness = 240 AND r.qualification = 'bachelor') OR (r.laboriousness = 120 AND r.qualification = 'master')), false) THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS share
FROM current_rows r JOIN plan_units p ON r.app_isu_id = p.up_id
WHERE r.year = 2023
GROUP BY p.unit_id
