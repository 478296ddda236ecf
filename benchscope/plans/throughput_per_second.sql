-- Per-second attempts, successes and mean latency per run.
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
  SELECT run_id, date_trunc('second', started_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS second_start, count(*) AS attempts,
         count(*) FILTER (WHERE success) AS successes,
         sum(latency_us) AS latency_sum_us,
         min(started_at) AS first_start,
         max(ended_at) AS last_end
  FROM attempts GROUP BY 1, 2
)
SELECT run_id, second_start, attempts, successes, coalesce((CAST(printf('%.2f', (latency_sum_us / NULLIF(successes, 0)) / 1e3) AS DOUBLE) + 0.0), 0.0) AS avg_latency_ms
FROM grouped
