-- Minutes in which committed writes of two or more runs hit the same order.
WITH req AS (
  SELECT DISTINCT * FROM request_log
), w AS (
  SELECT order_id, run_id, date_trunc('minute', ended_at AT TIME ZONE 'UTC') AS minute
  FROM req
  WHERE op = 'write' AND error IS NULL AND ended_at IS NOT NULL AND order_id IS NOT NULL
), m AS (
  SELECT order_id, minute, count(DISTINCT run_id) AS runs FROM w GROUP BY order_id, minute
)
SELECT order_id, count(*) AS minutes_written, count(*) FILTER (WHERE runs >= 2) AS contended_minutes,
       (100e0 * count(*) FILTER (WHERE runs >= 2)) / count(*) AS contended_pct
FROM m GROUP BY order_id
