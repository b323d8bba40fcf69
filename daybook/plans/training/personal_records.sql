-- The sessions that no earlier one of the same lift equals or beats.
SELECT *, row_number() OVER in_order::INTEGER AS record_number, lag(est_1rm_kg) OVER in_order AS previous_best_kg,
       (date - lag(date) OVER in_order)::INTEGER AS days_since_previous,
       lead(date) OVER in_order IS NULL AS is_current
FROM weighted_sessions AS this
WHERE NOT EXISTS (
    SELECT 1 FROM weighted_sessions AS earlier
    WHERE earlier.person_id = this.person_id AND earlier.exercise = this.exercise
      AND earlier.date < this.date AND earlier.est_1rm_kg >= this.est_1rm_kg
)
WINDOW in_order AS (PARTITION BY person_id, exercise ORDER BY date)
