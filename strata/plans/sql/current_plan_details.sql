SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY update_ts DESC NULLS LAST, ap_isu_id ASC NULLS LAST, on_check ASC NULLS LAST, laboriousness ASC NULLS LAST, academic_plan_in_field_of_study ASC NULLS LAST) AS rn FROM detail_history)
WHERE rn = 1
