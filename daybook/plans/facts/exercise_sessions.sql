-- Each person's sessions of each exercise, compared with the one before.
WITH totals AS (
    SELECT person_id, date, exercise, count(reps) AS sets, sum(reps)::BIGINT AS total_reps,
           sum(weight_kg * reps) AS volume_kg, max(weight_kg) AS top_weight_kg,
           max(weight_kg * (1 + reps::DOUBLE / 30)) AS estimate
    FROM staged_sets
    GROUP BY ALL
    HAVING count(reps) > 0
)
SELECT this.* EXCLUDE (estimate), round(this.estimate, 6) AS est_1rm_kg,
       round(this.estimate - previous.estimate, 6) AS est_1rm_change_kg,
       this.total_reps - previous.total_reps AS total_reps_change
FROM totals AS this
ASOF LEFT JOIN totals AS previous
       ON previous.person_id = this.person_id AND previous.exercise = this.exercise AND previous.date < this.date
