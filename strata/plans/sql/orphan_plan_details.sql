SELECT 'detail_history' AS source, id, CAST(count(*) AS BIGINT) AS records
FROM detail_history WHERE id NOT IN (SELECT id FROM plan_history) GROUP BY id
UNION ALL
SELECT 'detail_docs' AS source, plan_id AS id, CAST(count(*) AS BIGINT) AS records
FROM detail_docs WHERE plan_id NOT IN (SELECT id FROM plan_history) GROUP BY plan_id
