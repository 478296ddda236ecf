-- Session engines with their runs, the usable ones, and whether failed requests set the service rate.
WITH req AS (
  SELECT DISTINCT * FROM request_log
), attempts AS (
  SELECT *, (error IS NULL AND ended_at IS NOT NULL) AS success
  FROM req QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY seq) > 3
), per_run AS (
  SELECT run_id, count(*) AS attempts, count(*) FILTER (WHERE success) AS successes,
         sum(epoch_us(ended_at) - epoch_us(started_at)) FILTER (WHERE success) AS latency_sum_us,
         epoch_us(max(ended_at)) - epoch_us(min(started_at)) AS span_us
  FROM attempts GROUP BY run_id
), metrics AS (
  SELECT r.session_id, r.engine, r.run_id, p.attempts,
         coalesce(CAST(printf('%.2f', (latency_sum_us / NULLIF(successes, 0)) / 1e3) AS DOUBLE), 0.0) AS latency,
         CAST(printf('%.2f', attempts / (NULLIF(span_us, 0) / 1e6)) AS DOUBLE) AS tps
  FROM bench_runs r LEFT JOIN per_run p ON p.run_id = r.run_id
), top AS (
  SELECT *, coalesce(max(tps) OVER (PARTITION BY session_id, engine), 0) AS best FROM metrics
)
SELECT session_id, engine, count(*) AS runs, count(attempts) AS measured_runs,
       count(*) FILTER (WHERE best > 0 AND latency > 0 AND tps IS NOT NULL) AS compared_runs,
       max(best) > 0 AS has_curve,
       max(best) > 0 AND coalesce(max(latency) FILTER (WHERE tps = best), 0) <= 0 AS rate_from_failed_run
FROM top GROUP BY session_id, engine
