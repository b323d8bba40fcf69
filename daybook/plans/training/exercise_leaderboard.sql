-- The first ten places for each exercise and month with at least three lifters.
WITH lifts AS (
    SELECT exercise, date_trunc('month', date)::DATE AS month_start, person_id, date,
           round(weight_kg * (1 + reps::DOUBLE / 30), 6) AS kg
    FROM staged_sets
    WHERE date <= (SELECT today FROM run_clock) AND reps BETWEEN 1 AND 100 AND weight_kg > 0 AND weight_kg <= 400
)
SELECT exercise, month_start, person_id,
       rank() OVER (PARTITION BY exercise, month_start ORDER BY max(kg) DESC)::INTEGER AS place,
       max(kg) AS best_1rm_kg, first(date ORDER BY kg DESC, date) AS best_date,
       count(*) OVER (PARTITION BY exercise, month_start) AS lifters
FROM lifts
GROUP BY exercise, month_start, person_id
QUALIFY place <= 10 AND lifters >= 3
