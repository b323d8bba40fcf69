-- The sessions up to today that have an estimated one-rep max.
SELECT person_id, exercise, date, est_1rm_kg
FROM exercise_sessions
WHERE est_1rm_kg IS NOT NULL AND date <= (SELECT today FROM run_clock)
