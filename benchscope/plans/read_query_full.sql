-- Every row the benchmark read qualifies before its limit.
SELECT u.name, o.amount, o.status
FROM bench_users u
JOIN bench_orders o ON u.id = o.user_id
WHERE u.age > 30
