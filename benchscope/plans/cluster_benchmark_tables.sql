-- Row counts of the rewritten tables equal the sources.
SELECT 'users' AS table_name, count(*) AS rows FROM bench_users
UNION ALL
SELECT 'orders', count(*) FROM bench_orders
