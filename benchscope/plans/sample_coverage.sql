-- Sample count and longest gap between distinct sample times per run.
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
  SELECT run_id, min(started_at) AS s, max(ended_at) AS e FROM attempts GROUP BY run_id
), sp AS (
  SELECT spans.*, r.host FROM spans LEFT JOIN bench_runs r ON r.run_id = spans.run_id WHERE e IS NOT NULL
), samples AS (
  SELECT DISTINCT * FROM host_samples
), tagged AS (
  SELECT sp.run_id, x.ts FROM sp JOIN samples x ON x.host = sp.host AND x.ts BETWEEN sp.s AND sp.e
), cnt AS (
  SELECT run_id, count(*) AS n FROM tagged GROUP BY run_id
), t AS (
  SELECT DISTINCT run_id, epoch_us(ts) AS t FROM tagged
), g AS (
  SELECT run_id, max(t - prev) AS gap
  FROM (SELECT run_id, t, lag(t) OVER (PARTITION BY run_id ORDER BY t) AS prev FROM t)
  WHERE prev IS NOT NULL GROUP BY run_id
)
SELECT sp.run_id, coalesce(cnt.n, 0) AS samples, g.gap / 1e3 AS max_gap_ms,
       (epoch_us(sp.e) - epoch_us(sp.s)) / 1e3 AS span_ms
FROM sp LEFT JOIN cnt ON cnt.run_id = sp.run_id LEFT JOIN g ON g.run_id = sp.run_id
