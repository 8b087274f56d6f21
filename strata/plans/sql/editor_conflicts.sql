WITH unit_elements AS (
  SELECT fak_id, update_ts, unnest(CASE WHEN regexp_matches(wp_list, '^\s*\[') AND json_valid(wp_list) THEN from_json(wp_list, '["JSON"]') END) AS e FROM unit_history
),
editor_elements AS (
  SELECT fak_id, update_ts, unnest(CASE WHEN json_type(e->'editors') = 'ARRAY'
                                        THEN from_json(e->'editors', '["JSON"]') END) AS ed
  FROM unit_elements
),
editor_rows AS (
  SELECT TRY_CAST(ed->>'id' AS BIGINT) AS id, ed->>'username' AS username,
         ed->>'first_name' AS first_name, ed->>'last_name' AS last_name, ed->>'email' AS email,
         ed->>'isu_number' AS isu_number, fak_id, update_ts
  FROM editor_elements WHERE TRY_CAST(ed->>'id' AS BIGINT) IS NOT NULL
),
v AS (SELECT id, count(*) AS variants FROM (SELECT DISTINCT id, username, first_name, last_name, email, isu_number FROM editor_rows) GROUP BY id),
u AS (SELECT id, count(DISTINCT fak_id) AS units FROM editor_rows GROUP BY id)
SELECT v.id, CAST(v.variants AS BIGINT) AS variants, CAST(u.units AS BIGINT) AS units
FROM v JOIN u ON v.id = u.id WHERE v.variants > 1
