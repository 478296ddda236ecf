-- Nine counted data checks on users and orders.
WITH known AS (
  SELECT DISTINCT id FROM bench_users WHERE id IS NOT NULL
), o AS (
  SELECT bench_orders.*, known.id AS known_id FROM bench_orders LEFT JOIN known ON known.id = bench_orders.user_id
)
SELECT 'users_null_name' AS check_name, 'users' AS table_name, count(*) FILTER (WHERE name IS NULL) AS failing_rows FROM bench_users
UNION ALL SELECT 'users_null_age', 'users', count(*) FILTER (WHERE age IS NULL) FROM bench_users
UNION ALL SELECT 'users_age_out_of_range', 'users', count(*) FILTER (WHERE age IS NOT NULL AND (age < 18 OR age > 70)) FROM bench_users
UNION ALL SELECT 'users_duplicate_id', 'users', coalesce(sum(c), 0)::BIGINT FROM (SELECT id, count(*) AS c FROM bench_users GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'orders_null_user', 'orders', count(*) FILTER (WHERE user_id IS NULL) FROM o
UNION ALL SELECT 'orders_unknown_user', 'orders', count(*) FILTER (WHERE user_id IS NOT NULL AND known_id IS NULL) FROM o
UNION ALL SELECT 'orders_null_amount', 'orders', count(*) FILTER (WHERE amount IS NULL) FROM o
UNION ALL SELECT 'orders_amount_out_of_range', 'orders', count(*) FILTER (WHERE amount IS NOT NULL AND (amount < 10.00 OR amount > 500.00)) FROM o
UNION ALL SELECT 'orders_bad_status', 'orders', count(*) FILTER (WHERE status IS NULL OR status NOT IN ('COMPLETED', 'PENDING', 'CANCELLED')) FROM o
