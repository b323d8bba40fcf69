-- The watch workouts per person and day.
SELECT person_id, date,
       sum(if(contains(workout, 'strength') OR contains(workout, 'siłow'), NULL, duration_min)) AS cardio_min,
       sum(distance_km) AS cardio_km, sum(kcal) AS workout_kcal
FROM staged_workouts
GROUP BY ALL
