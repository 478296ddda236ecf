-- Mean successful latency per run with a 95% normal-approximation interval.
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
  SELECT run_id, count(*) AS n, sum(CAST(latency_us AS HUGEINT)) AS s1,
         sum(CAST(latency_us AS HUGEINT) * latency_us) AS s2
  FROM attempts WHERE success GROUP BY run_id HAVING count(*) >= 2
), m AS (
  SELECT run_id, n, (CAST(s1 AS DOUBLE) / n) / 1e3 AS mean_ms,
         sqrt(CAST(n * s2 - s1 * s1 AS DOUBLE) / CAST(n * (n - 1) AS DOUBLE)) / 1e3 AS sd_ms
  FROM g
), h AS (
  SELECT *, (CAST(1.96 AS DOUBLE) * sd_ms) / sqrt(CAST(n AS DOUBLE)) AS half_width_ms FROM m
)
SELECT run_id, n, mean_ms, sd_ms, half_width_ms, mean_ms - half_width_ms AS low_ms, mean_ms + half_width_ms AS high_ms
FROM h
