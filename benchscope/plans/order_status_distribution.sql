-- Orders and total amount per status, trimmed and upper-cased.
SELECT upper(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status_key,
       count(*) AS orders,
       CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount
FROM bench_orders
GROUP BY 1
