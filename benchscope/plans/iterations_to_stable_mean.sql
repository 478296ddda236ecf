-- The attempt from which on a run's mean latency stays within 5 % of its final mean.
WITH attempts AS (
  SELECT run_id, seq, CASE WHEN error IS NULL THEN epoch_us(ended_at) - epoch_us(started_at) END AS us
  FROM (SELECT DISTINCT * FROM request_log) QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY seq) > 3
), so_far AS (
  SELECT run_id, us, row_number() OVER by_seq AS position, count(us) OVER by_seq AS k, sum(us) OVER by_seq AS total,
         count(*) OVER (PARTITION BY run_id) AS attempts, count(us) OVER (PARTITION BY run_id) AS n,
         sum(us) OVER (PARTITION BY run_id) AS final
  FROM attempts WINDOW by_seq AS (PARTITION BY run_id ORDER BY seq ROWS UNBOUNDED PRECEDING)
), successes AS (
  SELECT * FROM so_far WHERE us IS NOT NULL AND final > 0
), settled AS (
  SELECT run_id, coalesce(max(k) FILTER (WHERE 20 * abs(total * n - final * k) > final * k), 0) + 1 AS s FROM successes GROUP BY run_id
)
SELECT p.run_id, p.attempts, (final / n) / 1000.0::DOUBLE AS final_mean_ms, position AS iterations_needed,
       position <= 200 AS settled_by_200, position <= 500 AS settled_by_500
FROM successes p JOIN settled ON settled.run_id = p.run_id AND settled.s = p.k
