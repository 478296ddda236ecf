-- Distinct samples within range, with memory in MiB.
SELECT host, probe, ts, cpu_pct, rss_bytes, rss_bytes / 1048576 AS ram_mb
FROM (SELECT DISTINCT * FROM host_samples)
WHERE NOT (cpu_pct IS NOT NULL AND (cpu_pct < 0 OR cpu_pct > 100))
  AND NOT (rss_bytes IS NOT NULL AND rss_bytes <= 0)
