-- The slope and the best session of each lift with at least three sessions.
WITH marked AS (
    SELECT *, first(date) OVER (PARTITION BY person_id, exercise ORDER BY est_1rm_kg DESC, date) AS best_date
    FROM weighted_sessions
), fitted AS (
    SELECT person_id, exercise, count(*) AS sessions, min(date) AS first_date, max(date) AS last_date,
           arg_max(est_1rm_kg, date) AS latest_kg, max(est_1rm_kg) AS best_kg, best_date,
           count(*) FILTER (date > best_date) AS sessions_since_best,
           7 * regr_slope(est_1rm_kg, date - best_date) AS slope
    FROM marked
    GROUP BY ALL
)
SELECT * EXCLUDE (slope), if(abs(slope) <= 1e-9, 0, slope) AS kg_per_week
FROM fitted
WHERE sessions >= 3
