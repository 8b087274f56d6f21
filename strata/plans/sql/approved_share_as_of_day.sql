WITH days AS (SELECT DISTINCT CAST(update_ts AS DATE) AS day FROM discipline_history WHERE update_ts IS NOT NULL),
state AS (
  SELECT d.day, h.id, h.status,
         row_number() OVER (PARTITION BY d.day, h.id ORDER BY h.update_ts DESC, h.discipline_code ASC NULLS LAST,
           h.title ASC NULLS LAST, h.description ASC NULLS LAST, h.status ASC NULLS LAST) AS rn
  FROM days d JOIN discipline_history h ON h.update_ts IS NOT NULL AND CAST(h.update_ts AS DATE) <= d.day
)
SELECT strftime(day, '%Y-%m-%d') AS day, CAST(count(*) AS BIGINT) AS disciplines,
       CAST(count(*) FILTER (WHERE status = 'AC') AS BIGINT) AS approved,
       CAST(count(*) FILTER (WHERE status = 'AC') AS DOUBLE) / count(*) AS share
FROM state WHERE rn = 1 GROUP BY day ORDER BY day
