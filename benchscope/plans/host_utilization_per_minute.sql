-- Per-host, per-minute samples, mean CPU and peak client memory.
WITH s AS (SELECT DISTINCT * FROM host_samples)
SELECT host, date_trunc('minute', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS minute_start,
       count(*) AS samples,
       (CAST(printf('%.2f', (sum(CAST(cpu_pct * 10 AS BIGINT)) / NULLIF(count(cpu_pct), 0)) / 1e1) AS DOUBLE) + 0.0) AS avg_cpu_pct,
       max(rss_bytes) AS max_rss_bytes
FROM s GROUP BY 1, 2
