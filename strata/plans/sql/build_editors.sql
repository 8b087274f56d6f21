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
found AS (
  SELECT id, username, first_name, last_name, email, isu_number FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY update_ts DESC NULLS LAST,
      username ASC NULLS LAST, first_name ASC NULLS LAST, last_name ASC NULLS LAST,
      email ASC NULLS LAST, isu_number ASC NULLS LAST) AS rn
    FROM editor_rows) WHERE rn = 1
),
editors AS (
  SELECT * FROM found
  UNION ALL
  SELECT id, username, first_name, last_name, email, isu_number FROM editor_registry
  WHERE id NOT IN (SELECT id FROM found)
)
SELECT * FROM editors
