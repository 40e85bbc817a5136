-- Each run's stretches of captures with no gap above a minute.
WITH once AS (
    SELECT DISTINCT run_id, capture_id, captured_at, html IS NULL OR error IS NOT NULL AS is_failed FROM captures
), gaps AS (
    SELECT *, epoch_us(captured_at) - lag(epoch_us(captured_at)) OVER (PARTITION BY run_id ORDER BY captured_at) AS gap
    FROM once
), numbered AS (
    SELECT *, count(*) FILTER (gap > 60000000) OVER (PARTITION BY run_id ORDER BY captured_at) AS session FROM gaps
)
SELECT run_id, min(captured_at) AS session_start, max(captured_at) AS session_end, count(*) AS capture_count,
    count(*) FILTER (is_failed) AS failed
FROM numbered GROUP BY run_id, session
