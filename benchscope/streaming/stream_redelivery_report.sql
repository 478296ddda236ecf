-- Repeated deliveries per client host.
WITH requests AS (
  SELECT host, run_id, seq, count(*) AS copies FROM request_log GROUP BY ALL
)
SELECT host, CAST(sum(copies) AS BIGINT) AS deliveries, count(*) AS requests, CAST(sum(copies) AS BIGINT) - count(*) AS repeats,
       100.0::DOUBLE * (sum(copies) - count(*)) / sum(copies) AS repeat_pct,
       count(DISTINCT run_id) FILTER (WHERE copies > 1) AS resent_runs
FROM requests GROUP BY host
