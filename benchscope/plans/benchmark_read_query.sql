-- Benchmark read: users older than 30 joined to their orders, the 50 lowest order ids.
SELECT u.name, o.amount, o.status
FROM bench_users u
JOIN bench_orders o ON u.id = o.user_id
WHERE u.age > 30
ORDER BY o.id
LIMIT 50
