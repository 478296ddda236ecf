-- Power-of-two latency histogram of successful attempts per run.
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
), b AS (
  SELECT run_id, CAST(CASE WHEN latency_us = 0 THEN 0 ELSE length(bin(latency_us)) END AS INTEGER) AS bucket
  FROM attempts WHERE success
)
SELECT run_id, bucket,
       CASE WHEN bucket = 0 THEN CAST(0 AS BIGINT) ELSE CAST(1 AS BIGINT) << (bucket - 1) END AS lower_us,
       CASE WHEN bucket = 0 THEN CAST(0 AS BIGINT) ELSE (CAST(1 AS BIGINT) << bucket) - 1 END AS upper_us,
       count(*) AS requests
FROM b GROUP BY run_id, bucket
