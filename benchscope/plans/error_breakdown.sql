-- Failures of each run by error class with their share of attempts.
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
), totals AS (
  SELECT run_id, count(*) AS attempts FROM attempts GROUP BY run_id
), f AS (
  SELECT run_id, CASE WHEN error IS NULL THEN 'no error text' ELSE lower(regexp_replace(string_split_regex(error, '[\r\n]')[1], '^\s+|\s+$', '', 'g')) END AS error_class, count(*) AS failures
  FROM attempts WHERE NOT success GROUP BY 1, 2
)
SELECT f.run_id, f.error_class, f.failures, (CAST(printf('%.2f', 100 * f.failures / t.attempts) AS DOUBLE) + 0.0) AS share_pct
FROM f JOIN totals t ON t.run_id = f.run_id
