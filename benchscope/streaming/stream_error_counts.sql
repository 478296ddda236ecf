-- Failed distinct requests per engine and error class.
WITH req AS (
  SELECT DISTINCT * FROM request_log
)
SELECT r.engine, CASE WHEN q.error IS NULL THEN 'no error text' ELSE lower(regexp_replace(string_split_regex(q.error, '[\r\n]')[1], '^\s+|\s+$', '', 'g')) END AS error_class, count(*) AS failures
FROM req q LEFT JOIN bench_runs r ON r.run_id = q.run_id
WHERE q.error IS NOT NULL OR q.ended_at IS NULL
GROUP BY 1, 2
