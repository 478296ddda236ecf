-- The ten slowest successful attempts of each run.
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
), r AS (
  SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY latency_us DESC, seq ASC) AS rank,
         seq, latency_us, started_at, op
  FROM attempts WHERE success
)
SELECT run_id, CAST(rank AS INTEGER) AS rank, seq, latency_us, started_at, op FROM r WHERE rank <= 10
