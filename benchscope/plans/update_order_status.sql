-- Set order 1 to CANCELLED; every other row unchanged.
SELECT id, user_id, amount, CASE WHEN id = 1 THEN 'CANCELLED' ELSE status END AS status FROM bench_orders
