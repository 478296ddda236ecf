-- MSER-5 warm-up cut per run and the steady-state mean after it.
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
), ok AS (
  SELECT run_id, seq, latency_us, row_number() OVER (PARTITION BY run_id ORDER BY seq) AS pos
  FROM outcome WHERE success
), b AS (
  SELECT run_id, (pos - 1) // 5 + 1 AS j, CAST(sum(latency_us) AS HUGEINT) AS total
  FROM ok GROUP BY 1, 2 HAVING count(*) = 5
), c AS (
  SELECT run_id, j, total,
         sum(total) OVER (PARTITION BY run_id ORDER BY j ROWS UNBOUNDED PRECEDING) AS c1,
         sum(total * total) OVER (PARTITION BY run_id ORDER BY j ROWS UNBOUNDED PRECEDING) AS c2
  FROM b
), t AS (
  SELECT run_id, count(*) AS k, sum(total) AS t1, sum(total * total) AS t2 FROM c GROUP BY run_id
), cand AS (
  SELECT run_id, j AS d, c1, c2 FROM c
  UNION ALL
  SELECT run_id, 0, 0, 0 FROM t
), s AS (
  SELECT x.run_id, t.k, x.d,
         CAST((t.k - x.d) * (t.t2 - x.c2) - (t.t1 - x.c1) * (t.t1 - x.c1) AS DOUBLE)
           / CAST((t.k - x.d) * (t.k - x.d) * (t.k - x.d) AS DOUBLE) AS stat,
         (CAST(t.t1 - x.c1 AS DOUBLE) / (t.k - x.d)) / 5000e0 AS steady
  FROM cand x JOIN t ON t.run_id = x.run_id
  WHERE t.k >= 2 AND x.d <= t.k // 2
), best AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY stat, d) AS pick FROM s
)
SELECT run_id, k AS batches, d AS truncated_batches, d * 5 AS truncated_requests, steady AS steady_mean_ms
FROM best WHERE pick = 1
