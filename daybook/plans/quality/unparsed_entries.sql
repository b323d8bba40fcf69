-- The sets without repetitions and the workouts without minutes.
SELECT person_id, 'staged_sets' AS table_name, file, field_number, set_number, date,
       exercise AS entry_name, set_text AS entry_text
FROM staged_sets
WHERE reps IS NULL
UNION ALL
SELECT person_id, 'staged_workouts', file, workout_number, 0, date, workout, workout_text
FROM staged_workouts
WHERE duration_min IS NULL
