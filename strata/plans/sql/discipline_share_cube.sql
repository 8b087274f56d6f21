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
approved_kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT d.*, s.cop_state,
           row_number() OVER (PARTITION BY d.wp_id ORDER BY d.update_ts DESC NULLS FIRST, discipline_code ASC NULLS LAST, wp_title ASC NULLS LAST, wp_status ASC NULLS LAST, unit_id ASC NULLS LAST, wp_description ASC NULLS LAST) AS rn
    FROM disciplines d JOIN states s ON d.wp_status = s.id)
  WHERE rn = 1
),
current_details AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY update_ts DESC NULLS LAST,
      ap_isu_id ASC NULLS LAST, on_check ASC NULLS LAST, laboriousness ASC NULLS LAST,
      academic_plan_in_field_of_study ASC NULLS LAST) AS rn
    FROM detail_history) WHERE rn = 1
),
places AS (
  SELECT DISTINCT id, json_extract_string(f, '$.field_of_study.number') AS programme,
         TRY_CAST(f->>'year' AS INTEGER) AS year, substr(f->>'qualification', 1, 20) AS qualification
  FROM (SELECT id, unnest(CASE WHEN regexp_matches(academic_plan_in_field_of_study, '^\s*\[') AND json_valid(academic_plan_in_field_of_study) THEN from_json(academic_plan_in_field_of_study, '["JSON"]') END) AS f FROM current_details)
),
current_plans AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY update_ts DESC NULLS LAST,
      academic_plan_in_field_of_study ASC NULLS LAST, wp_in_academic_plan ASC NULLS LAST) AS rn
    FROM plan_history) WHERE rn = 1
),
taught AS (
  SELECT DISTINCT id, TRY_CAST(e->>'id' AS BIGINT) AS wp_id
  FROM (SELECT id, unnest(CASE WHEN regexp_matches(wp_in_academic_plan, '^\s*\[') AND json_valid(wp_in_academic_plan) THEN from_json(wp_in_academic_plan, '["JSON"]') END) AS e FROM current_plans)
),
facts AS (
  SELECT p.programme, p.year, p.qualification, k.unit_id, t.wp_id,
         k.wp_description <> '' AS is_filled, a.cop_state
  FROM places p JOIN taught t ON p.id = t.id
  LEFT JOIN kept k ON t.wp_id = k.wp_id LEFT JOIN approved_kept a ON t.wp_id = a.wp_id
  WHERE t.wp_id IS NOT NULL
),
counted AS (
  SELECT concat_ws(',', CASE WHEN grouping(programme) = 0 THEN 'programme' END, CASE WHEN grouping(year) = 0 THEN 'year' END, CASE WHEN grouping(qualification) = 0 THEN 'qualification' END, CASE WHEN grouping(unit_id) = 0 THEN 'unit_id' END) AS slices,
         programme, year, qualification, unit_id,
         count(DISTINCT wp_id) AS disciplines,
         count(DISTINCT wp_id) FILTER (WHERE is_filled) AS filled,
         count(DISTINCT wp_id) FILTER (WHERE cop_state IS NOT NULL) AS with_status,
         count(DISTINCT wp_id) FILTER (WHERE cop_state = 'AC') AS approved
  FROM facts GROUP BY CUBE (programme, year, qualification, unit_id)
)
SELECT slices, programme, year, qualification, unit_id, disciplines, filled, CAST(filled AS DOUBLE) / disciplines AS annotation_share, with_status, approved,
       CAST(approved AS DOUBLE) / nullif(with_status, 0) AS approved_share
FROM counted
