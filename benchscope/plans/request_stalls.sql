-- Gaps over one second between consecutive distinct completion times per run.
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
), e AS (
  SELECT DISTINCT run_id, ended_at FROM attempts WHERE ended_at IS NOT NULL
), l AS (
  SELECT run_id, ended_at, lag(ended_at) OVER (PARTITION BY run_id ORDER BY ended_at) AS prev FROM e
)
SELECT run_id, prev AS gap_start, ended_at AS gap_end, (epoch_us(ended_at) - epoch_us(prev)) / 1e3 AS gap_ms
FROM l WHERE prev IS NOT NULL AND epoch_us(ended_at) - epoch_us(prev) > 1000000
