-- Model curve and measured points per session and engine, by series.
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
), per_run AS (
  SELECT run_id, count(*) AS attempts,
         count(*) FILTER (WHERE success) AS successes,
         sum(latency_us) AS latency_sum_us,
         min(started_at) AS first_start,
         max(ended_at) AS last_end
  FROM attempts GROUP BY run_id
), metrics AS (
  SELECT p.*, r.session_id, r.engine, r.connections, r.host, r.tool, r.workload, r.created_at,
         coalesce((CAST(printf('%.2f', (latency_sum_us / NULLIF(successes, 0)) / 1e3) AS DOUBLE) + 0.0), 0.0) AS avg_latency_ms,
         (CAST(printf('%.2f', attempts / (NULLIF(epoch_us(last_end) - epoch_us(first_start), 0) / 1e6)) AS DOUBLE) + 0.0) AS throughput_tps,
         (CAST(printf('%.2f', 100 * successes / attempts) AS DOUBLE) + 0.0) AS availability_pct
  FROM per_run p JOIN bench_runs r ON r.run_id = p.run_id
), rates AS (
  SELECT session_id, engine, greatest(coalesce(max(throughput_tps), 0.0), 0.0) * CAST(1.05 AS DOUBLE) AS mu
  FROM metrics GROUP BY session_id, engine
), points AS (
  SELECT m.session_id, m.run_id, m.engine, m.connections,
         (CAST(printf('%.3f', m.throughput_tps / r.mu) AS DOUBLE) + 0.0) AS rho,
         m.avg_latency_ms AS measured_latency_ms,
         (CAST(printf('%.2f', (1e0 / (r.mu - m.throughput_tps)) * 1000e0) AS DOUBLE) + 0.0) AS model_latency_ms
  FROM metrics m JOIN rates r ON r.session_id = m.session_id AND r.engine = m.engine
  WHERE r.mu > 0 AND m.avg_latency_ms > 0 AND m.throughput_tps IS NOT NULL
), points2 AS (
  SELECT *, (CAST(printf('%.2f', measured_latency_ms - model_latency_ms) AS DOUBLE) + 0.0) AS residual_ms, 'Ok' AS note FROM points
), curve AS (
SELECT session_id, engine, CAST(i AS INTEGER) AS point, (CAST(printf('%.3f', ((CAST(i AS DOUBLE) / 50e0) * CAST(0.95 AS DOUBLE))) AS DOUBLE) + 0.0) AS rho, (CAST(printf('%.2f', ((1e0 / (mu - (((CAST(i AS DOUBLE) / 50e0) * CAST(0.95 AS DOUBLE)) * mu))) * 1000e0)) AS DOUBLE) + 0.0) AS model_latency_ms, (CAST(printf('%.2f', (((CAST(i AS DOUBLE) / 50e0) * CAST(0.95 AS DOUBLE)) * mu)) AS DOUBLE) + 0.0) AS throughput_tps
FROM rates, range(1, 51) t(i)
WHERE mu > 0
)
SELECT session_id, engine, 'model' AS series, rho, model_latency_ms AS latency_ms FROM curve
UNION ALL
SELECT session_id, engine, 'measured' AS series, rho, measured_latency_ms AS latency_ms FROM points2
