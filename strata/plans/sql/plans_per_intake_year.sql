WITH pairs AS (SELECT DISTINCT id, selection_year FROM plan_intake),
n AS (SELECT id, count(*) AS years FROM pairs GROUP BY id)
SELECT p.selection_year, CAST(count(*) AS BIGINT) AS plans,
       CAST(count(*) FILTER (WHERE n.years > 1) AS BIGINT) AS conflicting
FROM pairs p JOIN n ON p.id = n.id GROUP BY p.selection_year
