-- The time of the run, and its day.
SELECT TIMESTAMP '2026-03-31 06:00:00' AS run_at, DATE '2026-03-31' AS today
