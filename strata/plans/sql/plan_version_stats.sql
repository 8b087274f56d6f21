WITH d AS (
  SELECT id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM plan_history) GROUP BY id
)
SELECT p.id, CAST(count(*) AS BIGINT) AS stored_rows, CAST(any_value(d.distinct_rows) AS BIGINT) AS distinct_rows,
       CAST(count(*) FILTER (WHERE p.update_ts IS NULL) AS BIGINT) AS null_ts_rows,
       min(p.update_ts) AS first_update_ts, max(p.update_ts) AS last_update_ts
FROM plan_history p JOIN d ON p.id = d.id
GROUP BY p.id
