-- Maximal stretches of two or more consecutive failed attempts per run, in seq order.
WITH req AS (
  SELECT DISTINCT * FROM request_log
), ranked AS (
  SELECT *, (error IS NULL AND ended_at IS NOT NULL) AS success,
         row_number() OVER (PARTITION BY run_id ORDER BY seq) AS seq_rank
  FROM req
), attempts AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY seq) AS p,
         sum(CASE WHEN success THEN 0 ELSE 1 END) OVER (PARTITION BY run_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS f
  FROM ranked WHERE seq_rank > 3
), islands AS (
  SELECT run_id, p - f AS island, seq, started_at, coalesce(ended_at, started_at) AS finished FROM attempts WHERE NOT success
)
SELECT run_id, count(*) AS length, min(seq) AS first_seq, max(seq) AS last_seq,
       min(started_at) AS started_at, max(finished) AS ended_at
FROM islands GROUP BY run_id, island HAVING count(*) >= 2
