-- The days with strength training in the gym log, on the watch, or both.
WITH on_watch AS (
    SELECT person_id, date, count(*) AS sessions, sum(duration_min) AS minutes
    FROM staged_workouts
    WHERE contains(workout, 'strength') OR contains(workout, 'siłow')
    GROUP BY ALL
)
SELECT person_id, date,
       CASE WHEN sets IS NULL THEN 'watch_only' WHEN sessions IS NULL THEN 'log_only' ELSE 'both' END AS agreement,
       ifnull(sets, 0) AS logged_sets, ifnull(sessions, 0) AS watch_sessions, minutes AS watch_min,
       noted IS TRUE AS has_health_note
FROM daily_strength
FULL JOIN on_watch USING (person_id, date)
LEFT JOIN (SELECT DISTINCT person_id, date, true AS noted FROM staged_health) USING (person_id, date)
