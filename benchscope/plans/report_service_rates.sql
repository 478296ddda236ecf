-- Service rate per exported report and engine.
WITH x AS (SELECT 1), rates AS (
  SELECT report_id, engine, greatest(coalesce(max(throughput_tps), 0.0), 0.0) * CAST(1.05 AS DOUBLE) AS mu
  FROM run_reports GROUP BY report_id, engine
)
SELECT report_id, engine, mu FROM rates
