-- Each person's offences, and what a first run publishes for them.
WITH everyone AS (
    SELECT person_id FROM people
    UNION SELECT person_id FROM journal_notes
    UNION SELECT person_id FROM food_entries
    UNION SELECT person_id FROM plan_loads
    UNION SELECT person_id FROM goal_loads
), judged AS (
    SELECT person_id, count(*) FILTER (severity = 'error') AS errors, count(*) FILTER (severity = 'warn') AS warnings,
           count(*) FILTER (severity = 'error' AND table_name = 'staged_sets') AS set_errors
    FROM everyone
    LEFT JOIN input_offences USING (person_id)
    GROUP BY person_id
)
SELECT person_id, CASE WHEN errors > 0 THEN 'error' WHEN warnings > 0 THEN 'warn' ELSE 'pass' END AS status,
       errors, warnings,
       if(errors = 0, ifnull(days, 0), 0) AS daily_rows,
       if(set_errors = 0, ifnull(sessions, 0), 0) AS session_rows,
       if(errors = 0, ifnull(weeks, 0), 0) AS weekly_rows,
       if(errors = 0, lifted, NULL) AS volume_kg
FROM judged
LEFT JOIN (SELECT person_id, count(*) AS days FROM daily_facts GROUP BY ALL) USING (person_id)
LEFT JOIN (SELECT person_id, count(*) AS sessions FROM exercise_sessions GROUP BY ALL) USING (person_id)
LEFT JOIN (SELECT person_id, count(*) AS weeks, sum(volume_kg) AS lifted FROM weekly_training GROUP BY ALL)
    USING (person_id)
