-- Each run's metrics as first reported at midnight and as corrected with all rows.
WITH req AS (
  SELECT DISTINCT l.*, date_trunc('day', r.created_at) + INTERVAL 1 DAY AS reported_at
  FROM request_log l JOIN bench_runs r ON r.run_id = l.run_id
), early_attempts AS (
  SELECT *, (error IS NULL AND ended_at IS NOT NULL) AS success
  FROM req WHERE logged_at < reported_at QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY seq) > 3
), early AS (
  SELECT run_id, count(*) AS attempts,
         coalesce(CAST(printf('%.2f', (sum(epoch_us(ended_at) - epoch_us(started_at)) FILTER (WHERE success)
                                       / NULLIF(count(*) FILTER (WHERE success), 0)) / 1e3) AS DOUBLE), 0.0) AS latency,
         CAST(printf('%.2f', count(*) / (NULLIF(epoch_us(max(ended_at)) - epoch_us(min(started_at)), 0) / 1e6)) AS DOUBLE) AS tps,
         CAST(printf('%.2f', 100 * count(*) FILTER (WHERE success) / count(*)) AS DOUBLE) AS available
  FROM early_attempts GROUP BY run_id
), complete_attempts AS (
  SELECT *, (error IS NULL AND ended_at IS NOT NULL) AS success
  FROM req QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY seq) > 3
), complete AS (
  SELECT run_id, count(*) AS attempts,
         coalesce(CAST(printf('%.2f', (sum(epoch_us(ended_at) - epoch_us(started_at)) FILTER (WHERE success)
                                       / NULLIF(count(*) FILTER (WHERE success), 0)) / 1e3) AS DOUBLE), 0.0) AS latency,
         CAST(printf('%.2f', count(*) / (NULLIF(epoch_us(max(ended_at)) - epoch_us(min(started_at)), 0) / 1e6)) AS DOUBLE) AS tps,
         CAST(printf('%.2f', 100 * count(*) FILTER (WHERE success) / count(*)) AS DOUBLE) AS available
  FROM complete_attempts GROUP BY run_id
)
SELECT c.run_id, date_trunc('day', r.created_at) + INTERVAL 1 DAY AS reported_at,
       coalesce(e.attempts, 0) AS first_attempts, c.attempts AS final_attempts,
       e.latency AS first_avg_latency_ms, c.latency AS final_avg_latency_ms,
       e.tps AS first_throughput_tps, c.tps AS final_throughput_tps,
       e.available AS first_availability_pct, c.available AS final_availability_pct,
       (coalesce(e.attempts, 0), e.latency, e.tps, e.available) IS DISTINCT FROM (c.attempts, c.latency, c.tps, c.available) AS restated
FROM complete c JOIN bench_runs r ON r.run_id = c.run_id LEFT JOIN early e ON e.run_id = c.run_id
