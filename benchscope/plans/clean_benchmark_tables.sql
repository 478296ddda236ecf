-- Orders that can be kept, with their status in normal form.
SELECT o.id, o.user_id, o.amount, upper(regexp_replace(o.status, '^\s+|\s+$', '', 'g')) AS status
FROM bench_orders o
WHERE o.user_id IN (SELECT id FROM bench_users WHERE name IS NOT NULL AND age BETWEEN 18 AND 70)
  AND o.amount BETWEEN 10.00 AND 500.00
  AND upper(regexp_replace(o.status, '^\s+|\s+$', '', 'g')) IN ('COMPLETED', 'PENDING', 'CANCELLED')
