-- Status versions of each order from committed writes, with validity intervals.
WITH req AS (
  SELECT DISTINCT * FROM request_log
), w AS (
  SELECT * FROM req
  WHERE op = 'write' AND error IS NULL AND ended_at IS NOT NULL
    AND order_id IN (SELECT id FROM bench_orders WHERE id IS NOT NULL)
)
SELECT order_id,
       CAST(row_number() OVER (PARTITION BY order_id ORDER BY ended_at, run_id, seq) AS INTEGER) AS version,
       new_status, run_id, seq, ended_at AS valid_from,
       lead(ended_at) OVER (PARTITION BY order_id ORDER BY ended_at, run_id, seq) AS valid_to
FROM w
