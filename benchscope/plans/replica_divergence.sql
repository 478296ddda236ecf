-- Orders whose last committed status differs between the two engines of a session.
WITH writes AS (
  SELECT DISTINCT run_id, seq, order_id, new_status, ended_at FROM request_log
  WHERE op = 'write' AND error IS NULL AND ended_at IS NOT NULL
), sessions AS (
  SELECT session_id FROM bench_runs GROUP BY session_id
  HAVING bool_or(engine = 'MySQL') AND bool_or(engine = 'PostgreSQL')
), ranked AS (
  SELECT r.session_id, r.engine, w.order_id, w.new_status,
         row_number() OVER (PARTITION BY r.session_id, r.engine, w.order_id
                            ORDER BY w.ended_at DESC, w.run_id DESC, w.seq DESC) AS place
  FROM writes w JOIN bench_runs r ON r.run_id = w.run_id
), last AS (
  SELECT * FROM ranked WHERE place = 1
), touched AS (
  SELECT DISTINCT l.session_id, o.id, o.status FROM last l JOIN sessions s ON s.session_id = l.session_id
  JOIN bench_orders o ON o.id = l.order_id
), final AS (
  SELECT t.session_id, t.id AS order_id,
         CASE WHEN m.order_id IS NULL THEN t.status ELSE m.new_status END AS mysql_status,
         CASE WHEN p.order_id IS NULL THEN t.status ELSE p.new_status END AS postgresql_status
  FROM touched t
  LEFT JOIN last m ON m.session_id = t.session_id AND m.order_id = t.id AND m.engine = 'MySQL'
  LEFT JOIN last p ON p.session_id = t.session_id AND p.order_id = t.id AND p.engine = 'PostgreSQL'
)
SELECT * FROM final WHERE mysql_status IS DISTINCT FROM postgresql_status
