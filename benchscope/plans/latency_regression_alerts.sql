-- Runs whose 95% latency interval lies wholly above or below the previous session's run.
SELECT c.run_id, p.prev_run_id, c.mean_ms, c.low_ms, c.high_ms,
       q.mean_ms AS prev_mean_ms, q.low_ms AS prev_low_ms, q.high_ms AS prev_high_ms,
       CASE WHEN c.low_ms > q.high_ms THEN 'slower' WHEN c.high_ms < q.low_ms THEN 'faster' ELSE 'same' END AS verdict
FROM (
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
), sess AS (
  SELECT session_id, min(created_at) AS session_start FROM bench_runs GROUP BY session_id
), pr AS (
  SELECT m.*, s.session_start FROM metrics m JOIN sess s ON s.session_id = m.session_id
), rep AS (
  SELECT engine, connections, workload, session_id, session_start, max(run_id) AS rep_run
  FROM pr GROUP BY engine, connections, workload, session_id, session_start
), prev AS (
  SELECT engine, connections, workload, session_id,
         lag(rep_run) OVER (PARTITION BY engine, connections, workload ORDER BY session_start, session_id) AS prev_run
  FROM rep
)
SELECT c.run_id, p.run_id AS prev_run_id,
       c.avg_latency_ms, p.avg_latency_ms AS prev_avg_latency_ms,
       CASE WHEN p.avg_latency_ms IS NULL OR c.avg_latency_ms IS NULL OR p.avg_latency_ms = 0 THEN NULL ELSE (CAST(printf('%.2f', (100e0 * (c.avg_latency_ms - p.avg_latency_ms)) / p.avg_latency_ms) AS DOUBLE) + 0.0) END AS latency_change_pct,
       c.throughput_tps, p.throughput_tps AS prev_throughput_tps,
       CASE WHEN p.throughput_tps IS NULL OR c.throughput_tps IS NULL OR p.throughput_tps = 0 THEN NULL ELSE (CAST(printf('%.2f', (100e0 * (c.throughput_tps - p.throughput_tps)) / p.throughput_tps) AS DOUBLE) + 0.0) END AS throughput_change_pct
FROM pr c
JOIN prev v ON v.engine = c.engine AND v.connections = c.connections AND v.workload = c.workload AND v.session_id = c.session_id
JOIN pr p ON p.run_id = v.prev_run
) p
JOIN (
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
), g AS (
  SELECT run_id, count(*) AS n, sum(CAST(latency_us AS HUGEINT)) AS s1,
         sum(CAST(latency_us AS HUGEINT) * latency_us) AS s2
  FROM attempts WHERE success GROUP BY run_id HAVING count(*) >= 2
), m AS (
  SELECT run_id, n, (CAST(s1 AS DOUBLE) / n) / 1e3 AS mean_ms,
         sqrt(CAST(n * s2 - s1 * s1 AS DOUBLE) / CAST(n * (n - 1) AS DOUBLE)) / 1e3 AS sd_ms
  FROM g
), h AS (
  SELECT *, (CAST(1.96 AS DOUBLE) * sd_ms) / sqrt(CAST(n AS DOUBLE)) AS half_width_ms FROM m
)
SELECT run_id, n, mean_ms, sd_ms, half_width_ms, mean_ms - half_width_ms AS low_ms, mean_ms + half_width_ms AS high_ms
FROM h
) c ON c.run_id = p.run_id
JOIN (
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
), g AS (
  SELECT run_id, count(*) AS n, sum(CAST(latency_us AS HUGEINT)) AS s1,
         sum(CAST(latency_us AS HUGEINT) * latency_us) AS s2
  FROM attempts WHERE success GROUP BY run_id HAVING count(*) >= 2
), m AS (
  SELECT run_id, n, (CAST(s1 AS DOUBLE) / n) / 1e3 AS mean_ms,
         sqrt(CAST(n * s2 - s1 * s1 AS DOUBLE) / CAST(n * (n - 1) AS DOUBLE)) / 1e3 AS sd_ms
  FROM g
), h AS (
  SELECT *, (CAST(1.96 AS DOUBLE) * sd_ms) / sqrt(CAST(n AS DOUBLE)) AS half_width_ms FROM m
)
SELECT run_id, n, mean_ms, sd_ms, half_width_ms, mean_ms - half_width_ms AS low_ms, mean_ms + half_width_ms AS high_ms
FROM h
) q ON q.run_id = p.prev_run_id
