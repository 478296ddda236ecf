-- Least-squares slope of client RSS over time per run.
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
  SELECT a.run_id, r.host, min(a.started_at) AS span_start, max(a.ended_at) AS span_end
  FROM attempts a JOIN bench_runs r ON r.run_id = a.run_id
  GROUP BY a.run_id, r.host
), samples AS (
  SELECT DISTINCT * FROM host_samples
), tagged AS (
  SELECT sp.run_id, sp.span_start, s.host, s.probe, s.ts, s.cpu_pct, s.rss_bytes
  FROM spans sp JOIN samples s ON s.host = sp.host AND s.ts BETWEEN sp.span_start AND sp.span_end
), g AS (
  SELECT run_id, count(*) AS samples, count(DISTINCT ts) AS times,
         sum(x) AS sx, sum(y) AS sy, sum(x * x) AS sxx, sum(x * y) AS sxy
  FROM (SELECT run_id, ts, CAST(epoch_us(ts) - epoch_us(span_start) AS HUGEINT) AS x,
               CAST(rss_bytes AS HUGEINT) AS y
        FROM tagged WHERE rss_bytes IS NOT NULL)
  GROUP BY run_id
)
SELECT run_id, samples,
       (CAST(CAST(samples * sxy - sx * sy AS VARCHAR) AS DOUBLE) / CAST(CAST(samples * sxx - sx * sx AS VARCHAR) AS DOUBLE)) * 1e6 AS slope_bytes_per_s,
       (CAST(CAST(sy AS VARCHAR) AS DOUBLE) / samples) / 1048576 AS mean_ram_mb
FROM g WHERE times >= 2
