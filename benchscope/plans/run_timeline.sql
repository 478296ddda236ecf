-- Registration, warm-up end, measured span and sampled span of each run.
WITH req AS (
  SELECT DISTINCT * FROM request_log
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY seq) <= 3 AS warmup FROM req
), per_run AS (
  SELECT run_id,
         max(ended_at) FILTER (WHERE warmup) AS warmup_end,
         min(started_at) FILTER (WHERE NOT warmup) AS span_start,
         max(ended_at) FILTER (WHERE NOT warmup) AS span_end,
         count(*) FILTER (WHERE NOT warmup) AS attempts
  FROM ranked GROUP BY run_id
), spans AS (
  SELECT p.*, r.host, r.created_at FROM per_run p JOIN bench_runs r ON r.run_id = p.run_id
  WHERE p.attempts > 0
), samples AS (
  SELECT DISTINCT * FROM host_samples
), sampled AS (
  SELECT sp.run_id, min(s.ts) AS first_sample, max(s.ts) AS last_sample
  FROM spans sp JOIN samples s ON s.host = sp.host AND s.ts BETWEEN sp.span_start AND sp.span_end
  GROUP BY sp.run_id
)
SELECT sp.run_id, sp.created_at AS registered_at, sp.warmup_end, sp.span_start AS first_attempt_start,
       sp.span_end AS last_attempt_end, x.first_sample, x.last_sample,
       (epoch_us(sp.span_start) - epoch_us(sp.created_at)) / 1e6 AS registration_lead_s
FROM spans sp LEFT JOIN sampled x ON x.run_id = sp.run_id
