-- Orders whose user_id is NULL or matches no user.
SELECT o.id, o.user_id, o.amount, o.status
FROM bench_orders o
WHERE o.user_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM bench_users u WHERE u.id = o.user_id)
