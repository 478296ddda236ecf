-- Mean latency, throughput and availability per connection count, one column per engine.
WITH sheets AS (
  SELECT *, CASE WHEN layout = 'cli' THEN connections_cli ELSE connections END AS conn FROM run_reports
), long AS (
  SELECT 'avg_latency_ms' AS metric, conn, engine, avg_latency_ms AS v FROM sheets
  UNION ALL SELECT 'throughput_tps', conn, engine, throughput_tps FROM sheets
  UNION ALL SELECT 'availability_pct', conn, engine, availability_pct FROM sheets
)
SELECT metric, conn AS connections,
       (sum(CAST(round(v * 100) AS BIGINT)) FILTER (WHERE engine = 'MySQL') / NULLIF(count(v) FILTER (WHERE engine = 'MySQL'), 0)) / 100e0 AS mysql,
       (sum(CAST(round(v * 100) AS BIGINT)) FILTER (WHERE engine = 'PostgreSQL') / NULLIF(count(v) FILTER (WHERE engine = 'PostgreSQL'), 0)) / 100e0 AS postgresql
FROM long GROUP BY metric, conn
