WITH per_plan AS (
  SELECT id AS plan_id, min(update_ts) AS first_seen,
         min(CASE WHEN on_check = 'verified' THEN update_ts END) AS first_verified
  FROM detail_history GROUP BY id
)
SELECT plan_id, first_seen, first_verified,
       CAST(epoch_us(first_verified) - epoch_us(first_seen) AS DOUBLE) / 3.6e9 AS hours_to_verify
FROM per_plan
