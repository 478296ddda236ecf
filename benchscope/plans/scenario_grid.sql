-- Every (connections, engine) pair per session, connections outermost.
WITH s AS (SELECT DISTINCT session_id FROM bench_runs),
g AS (SELECT * FROM (VALUES (1, 1, 'MySQL'), (2, 1, 'PostgreSQL'), (3, 10, 'MySQL'), (4, 10, 'PostgreSQL')) t(position, connections, engine))
SELECT s.session_id, CAST(g.position AS INTEGER) AS position, CAST(g.connections AS INTEGER) AS connections, g.engine
FROM s CROSS JOIN g
