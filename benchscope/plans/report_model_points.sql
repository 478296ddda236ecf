-- Measured against predicted latency per exported sheet row.
WITH sheets AS (
  SELECT *, CASE WHEN layout = 'cli' THEN connections_cli ELSE connections END AS conn FROM run_reports
), rates AS (
  SELECT report_id, engine, greatest(coalesce(max(throughput_tps), 0.0), 0.0) * CAST(1.05 AS DOUBLE) AS mu
  FROM run_reports GROUP BY report_id, engine
), points AS (
  SELECT s.report_id, s.engine, s.conn AS connections,
         (CAST(printf('%.3f', s.throughput_tps / r.mu) AS DOUBLE) + 0.0) AS rho,
         s.avg_latency_ms AS measured_latency_ms,
         (CAST(printf('%.2f', (1e0 / (r.mu - s.throughput_tps)) * 1000e0) AS DOUBLE) + 0.0) AS model_latency_ms
  FROM sheets s JOIN rates r ON r.report_id = s.report_id AND r.engine = s.engine
  WHERE r.mu > 0 AND s.avg_latency_ms > 0 AND s.throughput_tps IS NOT NULL
)
SELECT report_id, engine, connections, rho, measured_latency_ms, model_latency_ms,
       (CAST(printf('%.2f', measured_latency_ms - model_latency_ms) AS DOUBLE) + 0.0) AS residual_ms, 'Ok' AS note
FROM points
