-- Exported sheets of both layouts in one results schema.
WITH sheets AS (
  SELECT *, CASE WHEN layout = 'cli' THEN connections_cli ELSE connections END AS conn FROM run_reports
)
SELECT report_id, layout, engine, conn AS connections, avg_latency_ms, throughput_tps, cpu_pct, ram_mb,
       availability_pct, exported_at, 'measured' AS method
FROM sheets
