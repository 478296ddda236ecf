-- Orders after all committed writes, last commit winning.
WITH req AS (
  SELECT DISTINCT * FROM request_log
), w AS (
  SELECT * FROM req WHERE op = 'write' AND error IS NULL AND ended_at IS NOT NULL AND order_id IS NOT NULL
), ranked AS (
  SELECT order_id, new_status,
         row_number() OVER (PARTITION BY order_id ORDER BY ended_at DESC, run_id DESC, seq DESC) AS rn,
         count(*) OVER (PARTITION BY order_id) AS writes
  FROM w
), win AS (
  SELECT order_id, new_status, writes FROM ranked WHERE rn = 1
)
SELECT o.id, o.user_id, o.amount, CASE WHEN win.order_id IS NOT NULL THEN win.new_status ELSE o.status END AS status
FROM bench_orders o LEFT JOIN win ON win.order_id = o.id
