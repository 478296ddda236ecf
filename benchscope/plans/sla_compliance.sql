-- Share of attempts that succeeded within 100 ms.
WITH req AS (
  SELECT DISTINCT * FROM request_log
), outcome AS (
  SELECT *,
         (error IS NULL AND ended_at IS NOT NULL) AS success,
         CASE WHEN error IS NULL AND ended_at IS NOT NULL
              THEN epoch_us(ended_at) - epoch_us(started_at) END AS latency_us,
         row_number() OVER (PARTITION BY run_id ORDER BY seq) AS seq_rank
  FROM req
), attempts AS (
  SELECT * FROM outcome WHERE seq_rank > 3
)
, grouped AS (
  SELECT run_id, count(*) AS attempts,
         count(*) FILTER (WHERE success AND latency_us <= 100000) AS within_target
  FROM attempts GROUP BY run_id
)
SELECT run_id, attempts, within_target, (CAST(printf('%.2f', 100 * within_target / attempts) AS DOUBLE) + 0.0) AS compliance_pct
FROM grouped
