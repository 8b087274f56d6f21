WITH current_details AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY update_ts DESC NULLS LAST,
      ap_isu_id ASC NULLS LAST, on_check ASC NULLS LAST, laboriousness ASC NULLS LAST,
      academic_plan_in_field_of_study ASC NULLS LAST) AS rn
    FROM detail_history) WHERE rn = 1
),
plan_rows AS (
  SELECT id, on_check FROM (SELECT id, on_check, unnest(CASE WHEN regexp_matches(academic_plan_in_field_of_study, '^\s*\[') AND json_valid(academic_plan_in_field_of_study) THEN from_json(academic_plan_in_field_of_study, '["JSON"]') END) AS f FROM current_details)
  WHERE TRY_CAST(f->>'year' AS INTEGER) = 2023
),
current_plans AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY update_ts DESC NULLS LAST,
      academic_plan_in_field_of_study ASC NULLS LAST, wp_in_academic_plan ASC NULLS LAST) AS rn
    FROM plan_history) WHERE rn = 1
),
current_units AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY fak_id ORDER BY update_ts DESC NULLS LAST,
      fak_title ASC NULLS LAST, wp_list ASC NULLS LAST) AS rn
    FROM unit_history) WHERE rn = 1
),
teaching AS (
  SELECT DISTINCT p.id, u.fak_id AS unit_id
  FROM (SELECT id, unnest(CASE WHEN regexp_matches(wp_in_academic_plan, '^\s*\[') AND json_valid(wp_in_academic_plan) THEN from_json(wp_in_academic_plan, '["JSON"]') END) AS e FROM current_plans) p
  JOIN (SELECT fak_id, unnest(CASE WHEN regexp_matches(wp_list, '^\s*\[') AND json_valid(wp_list) THEN from_json(wp_list, '["JSON"]') END) AS e FROM current_units) u
    ON p.e->>'discipline_code' = u.e->>'discipline_code'
)
SELECT t.unit_id, count(*) AS total_rows, count(*) FILTER (WHERE r.on_check = 'verified') AS verified_rows,
       CAST(count(*) FILTER (WHERE r.on_check = 'verified') AS DOUBLE) / count(*) AS ratio
FROM plan_rows r LEFT JOIN teaching t ON r.id = t.id
GROUP BY t.unit_id
