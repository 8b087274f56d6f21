WITH feed_ids AS (
  SELECT DISTINCT TRY_CAST(unnest(from_json(body, '{"results": ["JSON"]}').results)->>'id' AS BIGINT) AS id
  FROM plan_pages WHERE json_valid(body) AND json_type(body) = 'OBJECT'
)
SELECT id, CAST(count(*) AS BIGINT) AS versions, max(update_ts) AS last_update_ts
FROM plan_history WHERE id NOT IN (SELECT id FROM feed_ids WHERE id IS NOT NULL)
GROUP BY id
