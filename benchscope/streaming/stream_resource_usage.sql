-- Mean CPU and client memory per run over samples inside its span.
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
), spans AS (
  SELECT a.run_id, r.host, min(a.started_at) AS s, max(a.ended_at) AS e
  FROM attempts a JOIN bench_runs r ON r.run_id = a.run_id GROUP BY a.run_id, r.host
), samples AS (
  SELECT DISTINCT * FROM host_samples
), g AS (
  SELECT sp.run_id, count(*) AS samples,
         sum(CAST(x.cpu_pct * 10 AS BIGINT)) AS cpu_tenths_sum, count(x.cpu_pct) AS cpu_values,
         sum(x.rss_bytes) AS rss_sum, count(x.rss_bytes) AS rss_values
  FROM spans sp JOIN samples x ON x.host = sp.host AND x.ts BETWEEN sp.s AND sp.e
  GROUP BY sp.run_id
)
SELECT run_id, samples,
       coalesce((CAST(printf('%.2f', (cpu_tenths_sum / NULLIF(cpu_values, 0)) / 1e1) AS DOUBLE) + 0.0), 0.0) AS cpu_pct,
       coalesce((CAST(printf('%.2f', (rss_sum / NULLIF(rss_values, 0)) / 1048576) AS DOUBLE) + 0.0), 0.0) AS ram_mb
FROM g
