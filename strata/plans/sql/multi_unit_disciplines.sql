WITH cu AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY fak_id ORDER BY update_ts DESC NULLS LAST, fak_title ASC NULLS LAST, wp_list ASC NULLS LAST) AS rn FROM unit_history)
WHERE rn = 1),
codes AS (SELECT DISTINCT fak_id, unnest(CASE WHEN regexp_matches(wp_list, '^\s*\[') AND json_valid(wp_list) THEN from_json(wp_list, '["JSON"]') END)->>'discipline_code' AS discipline_code FROM cu)
SELECT discipline_code, CAST(count(*) AS BIGINT) AS units FROM codes
WHERE discipline_code IS NOT NULL GROUP BY discipline_code HAVING count(*) >= 2
