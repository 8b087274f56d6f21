SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY update_ts DESC NULLS LAST, academic_plan_in_field_of_study ASC NULLS LAST, wp_in_academic_plan ASC NULLS LAST) AS rn FROM plan_history)
WHERE rn = 1
