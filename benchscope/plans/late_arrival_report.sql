-- How late request rows reach the log, per run.
WITH req AS (
  SELECT DISTINCT * FROM request_log
), d AS (
  SELECT run_id, (epoch_us(logged_at) - epoch_us(coalesce(ended_at, started_at))) / 1e6 AS delay_s FROM req
)
SELECT run_id, count(*) AS requests, count(*) FILTER (WHERE delay_s > 600e0) AS late,
       (100e0 * count(*) FILTER (WHERE delay_s > 600e0)) / count(*) AS late_pct,
       max(delay_s) AS max_delay_s
FROM d GROUP BY run_id
