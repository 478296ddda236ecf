-- Writes per order id from how many runs and hosts.
WITH req AS (
  SELECT DISTINCT * FROM request_log
), w AS (
  SELECT *, (error IS NULL AND ended_at IS NOT NULL) AS ok FROM req WHERE op = 'write'
)
SELECT order_id, count(*) AS writes, count(*) FILTER (WHERE ok) AS successful,
       count(DISTINCT run_id) AS runs, count(DISTINCT host) AS hosts,
       min(ended_at) FILTER (WHERE ok) AS first_commit, max(ended_at) FILTER (WHERE ok) AS last_commit
FROM w GROUP BY order_id
