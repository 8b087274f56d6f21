SELECT *, CAST(CASE WHEN regexp_matches(wp_list, '^\s*\[') AND json_valid(wp_list) THEN json_array_length(wp_list) END AS INTEGER) AS disciplines FROM (
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY fak_id ORDER BY update_ts DESC NULLS LAST, fak_title ASC NULLS LAST, wp_list ASC NULLS LAST) AS rn FROM unit_history)
WHERE rn = 1)
