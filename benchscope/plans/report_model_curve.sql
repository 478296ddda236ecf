-- Fifty-point M/M/1 curve per exported report and engine.
WITH x AS (SELECT 1), rates AS (
  SELECT report_id, engine, greatest(coalesce(max(throughput_tps), 0.0), 0.0) * CAST(1.05 AS DOUBLE) AS mu
  FROM run_reports GROUP BY report_id, engine
)
SELECT report_id, engine, CAST(i AS INTEGER) AS point, (CAST(printf('%.3f', ((CAST(i AS DOUBLE) / 50e0) * CAST(0.95 AS DOUBLE))) AS DOUBLE) + 0.0) AS rho, (CAST(printf('%.2f', ((1e0 / (mu - (((CAST(i AS DOUBLE) / 50e0) * CAST(0.95 AS DOUBLE)) * mu))) * 1000e0)) AS DOUBLE) + 0.0) AS model_latency_ms, (CAST(printf('%.2f', (((CAST(i AS DOUBLE) / 50e0) * CAST(0.95 AS DOUBLE)) * mu)) AS DOUBLE) + 0.0) AS throughput_tps
FROM rates, range(1, 51) t(i)
WHERE mu > 0
