-- Highest number of requests in flight at once per run.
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
  SELECT run_id, epoch_us(started_at) AS s, epoch_us(ended_at) AS e FROM attempts WHERE ended_at IS NOT NULL
), ev AS (
  SELECT run_id, s AS t, 1 AS delta FROM spans WHERE e > s
  UNION ALL
  SELECT run_id, e AS t, -1 AS delta FROM spans WHERE e > s
), sweep AS (
  SELECT run_id, sum(delta) OVER (PARTITION BY run_id ORDER BY t, delta ROWS UNBOUNDED PRECEDING) AS in_flight FROM ev
), peaks AS (
  SELECT run_id, max(in_flight) AS peak FROM sweep GROUP BY run_id
), ids AS (
  SELECT DISTINCT run_id FROM spans
)
SELECT i.run_id, r.connections, CAST(coalesce(p.peak, 0) AS BIGINT) AS max_in_flight,
       coalesce(p.peak, 0) > r.connections AS over_limit
FROM ids i LEFT JOIN peaks p ON p.run_id = i.run_id LEFT JOIN bench_runs r ON r.run_id = i.run_id
