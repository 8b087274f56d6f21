WITH states AS (
  SELECT CAST(row_number() OVER (ORDER BY cop_state ASC NULLS LAST) AS INTEGER) AS id,
         cop_state,
         CASE cop_state WHEN 'AC' THEN 'одобрено' WHEN 'AR' THEN 'архив'
                        WHEN 'EX' THEN 'на экспертизе' WHEN 'RE' THEN 'на доработке'
                        ELSE 'в работе' END AS state_name
  FROM (SELECT DISTINCT e->>'status' AS cop_state
        FROM (SELECT unnest(CASE WHEN regexp_matches(wp_in_academic_plan, '^\s*\[') AND json_valid(wp_in_academic_plan) THEN from_json(wp_in_academic_plan, '["JSON"]') END) AS e FROM plan_history))
)
SELECT * FROM states
