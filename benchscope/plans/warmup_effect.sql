-- Mean latency of successful warm-up requests against the rest of the run.
WITH req AS (
  SELECT DISTINCT * FROM request_log
), outcome AS (
  SELECT *,
         (error IS NULL AND ended_at IS NOT NULL) AS success,
         CASE WHEN error IS NULL AND ended_at IS NOT NULL
              THEN epoch_us(ended_at) - epoch_us(started_at) END AS latency_us,
         row_number() OVER (PARTITION BY run_id ORDER BY seq) AS seq_rank
  FROM req
), attempts AS (
  SELECT * FROM outcome WHERE seq_rank > 3
), g AS (
  SELECT run_id,
         sum(latency_us) FILTER (WHERE success AND seq_rank <= 3) AS ws,
         count(*) FILTER (WHERE success AND seq_rank <= 3) AS wn,
         sum(latency_us) FILTER (WHERE success AND seq_rank > 3) AS ss,
         count(*) FILTER (WHERE success AND seq_rank > 3) AS sn
  FROM outcome GROUP BY run_id
), m AS (
  SELECT run_id, (ws / wn) / 1e3 AS warmup_latency_ms, (ss / sn) / 1e3 AS steady_latency_ms
  FROM g WHERE wn > 0 AND sn > 0
)
SELECT run_id, warmup_latency_ms, steady_latency_ms,
       CASE WHEN steady_latency_ms = 0 THEN NULL ELSE warmup_latency_ms / steady_latency_ms END AS ratio
FROM m
