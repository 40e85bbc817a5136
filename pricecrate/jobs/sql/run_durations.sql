-- The time from each run's first capture to its last.
SELECT run_id, count(DISTINCT capture_id) AS capture_count, min(captured_at) AS first_at, max(captured_at) AS last_at,
    ((epoch_us(last_at) - epoch_us(first_at) + 5000) // 10000 * 0.01)::DECIMAL(18, 2) AS seconds
FROM captures GROUP BY run_id
