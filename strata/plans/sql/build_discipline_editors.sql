WITH unit_elements AS (
  SELECT unnest(CASE WHEN regexp_matches(wp_list, '^\s*\[') AND json_valid(wp_list) THEN from_json(wp_list, '["JSON"]') END) AS e FROM unit_history
),
pairs AS (
  SELECT TRY_CAST(e->>'id' AS BIGINT) AS wp_id,
         TRY_CAST(unnest(CASE WHEN json_type(e->'editors') = 'ARRAY'
                              THEN from_json(e->'editors', '["JSON"]') END)->>'id' AS BIGINT) AS editor_id
  FROM unit_elements
)
SELECT DISTINCT wp_id, editor_id FROM pairs WHERE wp_id IS NOT NULL AND editor_id IS NOT NULL
