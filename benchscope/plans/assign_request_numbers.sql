-- Consecutive numbers for distinct requests in (run_id, seq) order.
SELECT row_number() OVER (ORDER BY run_id, seq) AS row_number, run_id, seq
FROM (SELECT DISTINCT run_id, seq FROM request_log)
