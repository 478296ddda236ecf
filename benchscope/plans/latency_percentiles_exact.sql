-- Nearest-rank percentiles and maximum of successful latency per run.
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
), s AS (
  SELECT run_id, latency_us,
         row_number() OVER (PARTITION BY run_id ORDER BY latency_us) AS r,
         count(*) OVER (PARTITION BY run_id) AS n
  FROM attempts WHERE success
)
SELECT run_id, max(n) AS successes,
       max(latency_us) FILTER (WHERE r = (50 * n + 99) // 100) / 1e3 AS p50_ms,
       max(latency_us) FILTER (WHERE r = (95 * n + 99) // 100) / 1e3 AS p95_ms,
       max(latency_us) FILTER (WHERE r = (99 * n + 99) // 100) / 1e3 AS p99_ms,
       max(latency_us) / 1e3 AS max_ms
FROM s GROUP BY run_id
