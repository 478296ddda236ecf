-- The ten user ids holding the most orders, with whether the user exists.
WITH per_user AS (
  SELECT user_id, count(*) AS orders, CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount
  FROM bench_orders WHERE user_id IS NOT NULL GROUP BY user_id
), best AS (
  SELECT * FROM per_user ORDER BY orders DESC, user_id ASC LIMIT 10
)
SELECT CAST(row_number() OVER (ORDER BY orders DESC, user_id ASC) AS INTEGER) AS rank,
       user_id, orders, total_amount,
       EXISTS (SELECT 1 FROM bench_users u WHERE u.id = best.user_id) AS known_user
FROM best
