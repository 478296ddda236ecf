-- Statuses that writes without a known end may have left orders in, per session and engine.
WITH writes AS (
  SELECT DISTINCT r.session_id, r.engine, l.* FROM request_log l JOIN bench_runs r ON r.run_id = l.run_id WHERE l.op = 'write'
), last AS (
  SELECT session_id, engine, order_id, new_status, ended_at FROM writes WHERE error IS NULL AND ended_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_id, engine, order_id ORDER BY ended_at DESC, run_id DESC, seq DESC) = 1
)
SELECT w.session_id, w.engine, w.order_id, w.new_status AS possible_status,
       CASE WHEN l.order_id IS NULL THEN o.status ELSE l.new_status END AS known_status, count(*) AS writes
FROM writes w JOIN bench_orders o ON o.id = w.order_id
LEFT JOIN last l ON l.session_id = w.session_id AND l.engine = w.engine AND l.order_id = w.order_id
WHERE w.ended_at IS NULL AND (l.order_id IS NULL OR l.ended_at <= w.started_at)
GROUP BY ALL HAVING possible_status IS DISTINCT FROM known_status
