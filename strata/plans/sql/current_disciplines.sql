SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY update_ts DESC NULLS LAST, discipline_code ASC NULLS LAST, title ASC NULLS LAST, description ASC NULLS LAST, status ASC NULLS LAST) AS rn FROM discipline_history)
WHERE rn = 1
