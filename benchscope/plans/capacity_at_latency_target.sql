-- Largest load within a 50 ms predicted latency per session and engine.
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
)
SELECT session_id, engine, mu, greatest(mu - 1000e0 / 50e0, 0e0) AS max_tps,
       greatest(mu - 1000e0 / 50e0, 0e0) / mu AS utilisation
FROM rates WHERE mu > 0
