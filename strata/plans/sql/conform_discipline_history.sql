SELECT id, update_ts, 'discipline_code_length' AS rule, discipline_code AS value
FROM discipline_history WHERE length(discipline_code) > 20
UNION ALL
SELECT id, update_ts, 'status_length' AS rule, status AS value
FROM discipline_history WHERE length(status) > 3
