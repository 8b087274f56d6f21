SELECT 'plan_history' AS table_name, CAST((SELECT count(*) FROM plan_history) AS BIGINT) AS total_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM plan_history)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FROM plan_history) - (SELECT count(*) FROM (SELECT DISTINCT * FROM plan_history)) AS BIGINT) AS duplicate_rows
UNION ALL
SELECT 'unit_history' AS table_name, CAST((SELECT count(*) FROM unit_history) AS BIGINT) AS total_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM unit_history)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FROM unit_history) - (SELECT count(*) FROM (SELECT DISTINCT * FROM unit_history)) AS BIGINT) AS duplicate_rows
UNION ALL
SELECT 'detail_history' AS table_name, CAST((SELECT count(*) FROM detail_history) AS BIGINT) AS total_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM detail_history)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FROM detail_history) - (SELECT count(*) FROM (SELECT DISTINCT * FROM detail_history)) AS BIGINT) AS duplicate_rows
UNION ALL
SELECT 'discipline_history' AS table_name, CAST((SELECT count(*) FROM discipline_history) AS BIGINT) AS total_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM discipline_history)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FROM discipline_history) - (SELECT count(*) FROM (SELECT DISTINCT * FROM discipline_history)) AS BIGINT) AS duplicate_rows
UNION ALL
SELECT 'discipline_markup' AS table_name, CAST((SELECT count(*) FROM discipline_markup) AS BIGINT) AS total_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM discipline_markup)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FROM discipline_markup) - (SELECT count(*) FROM (SELECT DISTINCT * FROM discipline_markup)) AS BIGINT) AS duplicate_rows
