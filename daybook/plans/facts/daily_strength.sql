-- The gym log per person and day.
SELECT person_id, date, count(DISTINCT exercise) AS exercises, count(reps) AS sets, sum(weight_kg * reps) AS volume_kg
FROM staged_sets
GROUP BY ALL
