WITH current_details AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY update_ts DESC NULLS LAST,
      ap_isu_id ASC NULLS LAST, on_check ASC NULLS LAST, laboriousness ASC NULLS LAST,
      academic_plan_in_field_of_study ASC NULLS LAST) AS rn
    FROM detail_history) WHERE rn = 1
), current_rows AS (
  SELECT on_check, laboriousness,
         TRY_CAST(f->>'year' AS INTEGER) AS year, substr(f->>'qualification', 1, 20) AS qualification,
         f->'field_of_study'->>'number' AS programme
  FROM (SELECT *, unnest(CASE WHEN regexp_matches(academic_plan_in_field_of_study, '^\s*\[') AND json_valid(academic_plan_in_field_of_study) THEN from_json(academic_plan_in_field_of_study, '["JSON"]') END) AS f FROM current_details)
), flagged AS (
  SELECT programme, year,
         CASE WHEN on_check = 'verified' THEN 1 ELSE 0 END AS verified,
         CASE WHEN NOT coalesce(((laboriousness = 240 AND qualification = 'bachelor') OR (laboriousness = 120 AND qualification = 'master')), false) THEN 1 ELSE 0 END AS invalid
  FROM current_rows
)
SELECT programme, year, CAST(count(*) AS BIGINT) AS plan_rows,
       CAST(sum(verified) AS BIGINT) AS verified_rows,
       CAST(sum(verified) AS DOUBLE) / count(*) AS verified_share,
       CAST(sum(invalid) AS BIGINT) AS invalid_rows,
       CAST(sum(invalid) AS DOUBLE) / count(*) AS invalid_share
FROM flagged GROUP BY programme, year
