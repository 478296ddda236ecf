-- Read-only against mixed workload metrics per engine and connection count.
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
)
SELECT engine, connections,
       count(*) FILTER (WHERE lower(trim(workload)) = 'read_only') AS read_only_runs,
       count(*) FILTER (WHERE lower(trim(workload)) = 'mixed') AS mixed_runs,
       (sum(CAST(round(avg_latency_ms * 100) AS BIGINT)) FILTER (WHERE lower(trim(workload)) = 'read_only' AND avg_latency_ms > 0) / NULLIF(count(*) FILTER (WHERE lower(trim(workload)) = 'read_only' AND avg_latency_ms > 0), 0)) / 100e0 AS read_only_latency_ms,
       (sum(CAST(round(avg_latency_ms * 100) AS BIGINT)) FILTER (WHERE lower(trim(workload)) = 'mixed' AND avg_latency_ms > 0) / NULLIF(count(*) FILTER (WHERE lower(trim(workload)) = 'mixed' AND avg_latency_ms > 0), 0)) / 100e0 AS mixed_latency_ms,
       (sum(CAST(round(throughput_tps * 100) AS BIGINT)) FILTER (WHERE lower(trim(workload)) = 'read_only') / NULLIF(count(throughput_tps) FILTER (WHERE lower(trim(workload)) = 'read_only'), 0)) / 100e0 AS read_only_tps,
       (sum(CAST(round(throughput_tps * 100) AS BIGINT)) FILTER (WHERE lower(trim(workload)) = 'mixed') / NULLIF(count(throughput_tps) FILTER (WHERE lower(trim(workload)) = 'mixed'), 0)) / 100e0 AS mixed_tps
FROM metrics GROUP BY engine, connections
