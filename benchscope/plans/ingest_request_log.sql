-- Clean requests: known runs, non-negative duration, labelled, with outcome and warm-up flag.
WITH req AS (
  SELECT DISTINCT * FROM request_log
), clean AS (
  SELECT q.*, r.session_id, r.engine, r.connections
  FROM req q JOIN bench_runs r ON r.run_id = q.run_id
  WHERE NOT (q.ended_at < q.started_at) OR q.ended_at IS NULL
)
SELECT run_id, seq, session_id, host, engine, connections, op, order_id, new_status, started_at, ended_at, error,
       CASE WHEN error IS NULL AND ended_at IS NOT NULL THEN epoch_us(ended_at) - epoch_us(started_at) ELSE 0 END AS latency_us,
       (error IS NULL AND ended_at IS NOT NULL) AS success,
       row_number() OVER (PARTITION BY run_id ORDER BY seq) <= 3 AS warmup
FROM clean
