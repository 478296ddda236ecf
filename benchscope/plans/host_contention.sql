-- Per host and UTC minute: runs issuing attempts, attempt rate and mean host CPU.
WITH req AS (
  SELECT DISTINCT * FROM request_log
), attempts AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY seq) AS seq_rank FROM req
), load AS (
  SELECT host, date_trunc('minute', started_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS minute_start,
         count(DISTINCT run_id) AS runs, count(*) AS attempts
  FROM attempts WHERE seq_rank > 3 GROUP BY 1, 2
), s AS (
  SELECT DISTINCT * FROM host_samples
), cpu AS (
  SELECT host, date_trunc('minute', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS minute_start,
         CAST(printf('%.2f', (sum(CAST(cpu_pct * 10 AS BIGINT)) / NULLIF(count(cpu_pct), 0)) / 1e1) AS DOUBLE) + 0.0 AS avg_cpu_pct
  FROM s GROUP BY 1, 2
)
SELECT l.host, l.minute_start, l.runs, l.attempts, l.attempts / 60e0 AS attempts_per_s, c.avg_cpu_pct
FROM load l LEFT JOIN cpu c ON c.host = l.host AND c.minute_start = l.minute_start
