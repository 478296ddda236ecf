-- Sampling gaps over one second per host and probe, and whether a run span overlaps them.
WITH req AS (
  SELECT DISTINCT * FROM request_log
), attempts AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY seq) AS seq_rank FROM req
), spans AS (
  SELECT r.host, min(a.started_at) AS s, max(a.ended_at) AS e
  FROM attempts a JOIN bench_runs r ON r.run_id = a.run_id
  WHERE a.seq_rank > 3 GROUP BY a.run_id, r.host
), t AS (
  SELECT DISTINCT host, probe, ts FROM host_samples
), g AS (
  SELECT host, probe, lag(ts) OVER (PARTITION BY host, probe ORDER BY ts) AS gap_start, ts AS gap_end FROM t
)
SELECT g.host, g.probe, g.gap_start, g.gap_end,
       (epoch_us(g.gap_end) - epoch_us(g.gap_start)) / 1e3 AS gap_ms,
       EXISTS (SELECT 1 FROM spans sp WHERE sp.host = g.host AND sp.e >= sp.s
               AND sp.s < g.gap_end AND sp.e > g.gap_start) AS during_run
FROM g
WHERE g.gap_start IS NOT NULL AND epoch_us(g.gap_end) - epoch_us(g.gap_start) > 1000000
