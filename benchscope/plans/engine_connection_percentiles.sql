-- Nearest-rank latency percentiles pooled per engine and connection count.
WITH req AS (
  SELECT DISTINCT * FROM request_log
), outcome AS (
  SELECT *,
         (error IS NULL AND ended_at IS NOT NULL) AS success,
         CASE WHEN error IS NULL AND ended_at IS NOT NULL
              THEN epoch_us(ended_at) - epoch_us(started_at) END AS latency_us,
         row_number() OVER (PARTITION BY run_id ORDER BY seq) AS seq_rank
  FROM req
), pooled AS (
  SELECT r.engine, r.connections, o.latency_us
  FROM outcome o JOIN bench_runs r ON r.run_id = o.run_id
  WHERE o.seq_rank > 3 AND o.success
), s AS (
  SELECT engine, connections, latency_us,
         row_number() OVER (PARTITION BY engine, connections ORDER BY latency_us) AS r,
         count(*) OVER (PARTITION BY engine, connections) AS n
  FROM pooled
)
SELECT engine, connections, max(n) AS successes,
       max(latency_us) FILTER (WHERE r = (50 * n + 99) // 100) / 1e3 AS p50_ms,
       max(latency_us) FILTER (WHERE r = (95 * n + 99) // 100) / 1e3 AS p95_ms,
       max(latency_us) FILTER (WHERE r = (99 * n + 99) // 100) / 1e3 AS p99_ms
FROM s GROUP BY engine, connections
