-- Planned against logged distinct requests per run.
WITH logged AS (
  SELECT run_id, count(*) AS logged FROM (SELECT DISTINCT run_id, seq FROM request_log) GROUP BY run_id
), planned AS (
  SELECT run_id, CAST(iterations AS BIGINT) + 3 AS planned FROM bench_runs WHERE iterations IS NOT NULL
)
SELECT p.run_id, p.planned, coalesce(l.logged, 0) AS logged, p.planned - coalesce(l.logged, 0) AS missing,
       coalesce(l.logged, 0) = p.planned AS complete
FROM planned p LEFT JOIN logged l ON l.run_id = p.run_id
