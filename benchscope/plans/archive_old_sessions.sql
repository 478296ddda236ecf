-- Result sheets of sessions whose log rows are all more than 7 days older than the latest row.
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
), samples AS (
  SELECT DISTINCT * FROM host_samples
), resources AS (
  SELECT m.run_id,
         sum(CAST(s.cpu_pct * 10 AS BIGINT)) AS cpu_tenths_sum, count(s.cpu_pct) AS cpu_values,
         sum(s.rss_bytes) AS rss_sum, count(s.rss_bytes) AS rss_values
  FROM metrics m JOIN samples s ON s.host = m.host AND s.ts BETWEEN m.first_start AND m.last_end
  GROUP BY m.run_id
), summary AS (
  SELECT m.run_id, m.session_id, m.engine, m.connections, m.avg_latency_ms, m.throughput_tps,
         coalesce((CAST(printf('%.2f', (x.cpu_tenths_sum / NULLIF(x.cpu_values, 0)) / 1e1) AS DOUBLE) + 0.0), 0.0) AS cpu_pct,
         coalesce((CAST(printf('%.2f', (x.rss_sum / NULLIF(x.rss_values, 0)) / 1048576) AS DOUBLE) + 0.0), 0.0) AS ram_mb,
         m.availability_pct, 'measured' AS method,
         m.tool, m.workload, m.created_at
  FROM metrics m LEFT JOIN resources x ON x.run_id = m.run_id
), finished AS (
  SELECT r.session_id FROM bench_runs r JOIN request_log l ON l.run_id = r.run_id GROUP BY r.session_id
  HAVING bool_and(coalesce(l.logged_at < (SELECT max(logged_at) FROM request_log) - INTERVAL 168 HOURS, false))
)
SELECT session_id AS report_id, tool AS layout, engine,
       CASE WHEN tool IS DISTINCT FROM 'cli' THEN connections END AS connections,
       CASE WHEN tool = 'cli' THEN connections END AS connections_cli, avg_latency_ms, throughput_tps, cpu_pct,
       CASE WHEN tool IS DISTINCT FROM 'cli' THEN ram_mb END AS ram_mb, availability_pct,
       (SELECT max(logged_at) FROM request_log) AS exported_at
FROM summary WHERE session_id IN (SELECT session_id FROM finished)
