-- The failures and the status of every check.
WITH counted(table_name, column_name, check_kind, failures) AS (
    SELECT table_name, column_name, 'between', count(bad_value)
    FROM plausible_ranges LEFT JOIN range_violations USING (table_name, column_name) GROUP BY ALL
    UNION ALL SELECT 'staged_checkins', 'date', 'unique', count(*) FROM duplicate_day_notes WHERE folder = 'Days'
    UNION ALL SELECT 'staged_checkins', 'date', 'not_null', count(*) - count(date) FROM staged_checkins
    UNION ALL SELECT 'staged_health', 'date', 'unique', count(*) FROM duplicate_day_notes WHERE folder = 'Health'
    UNION ALL SELECT 'staged_health', 'date', 'not_null', count(*) - count(date) FROM staged_health
    UNION ALL SELECT 'staged_sets', 'reps', 'not_null', count(*) - count(reps) FROM staged_sets
    UNION ALL SELECT 'staged_workouts', 'duration_min', 'not_null', count(*) - count(duration_min) FROM staged_workouts
    UNION ALL SELECT 'staged_plan', 'weekday', 'accepted_values', count(DISTINCT weekday) FROM staged_plan
              WHERE weekday NOT IN ('monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday', 'sunday')
    UNION ALL SELECT 'daily_facts', 'date', 'unique', count(*)
              FROM (SELECT 1 FROM daily_facts GROUP BY person_id, date HAVING count(date) > 1)
    UNION ALL SELECT 'daily_facts', 'date', 'not_null', count(*) - count(date) FROM daily_facts
    UNION ALL SELECT 'daily_facts', 'plan_status', 'not_null', count(*) - count(plan_status) FROM daily_facts
    UNION ALL SELECT 'daily_facts', 'plan_status', 'accepted_values', count(DISTINCT plan_status) FROM daily_facts
              WHERE plan_status NOT IN ('done', 'planned', 'skipped', 'extra', 'rest')
    UNION ALL SELECT 'daily_facts', 'food_status', 'not_null', count(*) - count(food_status) FROM daily_facts
    UNION ALL SELECT 'daily_facts', 'food_status', 'accepted_values', count(DISTINCT food_status) FROM daily_facts
              WHERE food_status NOT IN ('not_logged', 'no_target', 'incomplete', 'under', 'on_target', 'over')
    UNION ALL SELECT 'exercise_sessions', 'date,exercise', 'unique_combination', count(*)
              FROM (SELECT 1 FROM exercise_sessions GROUP BY person_id, date, exercise HAVING count(*) > 1)
    UNION ALL SELECT 'weekly_training', 'week_start', 'unique', count(*)
              FROM (SELECT 1 FROM weekly_training GROUP BY person_id, week_start HAVING count(week_start) > 1)
    UNION ALL SELECT 'weekly_training', 'week_start', 'not_null', count(*) - count(week_start) FROM weekly_training
    UNION ALL SELECT 'weekly_training', 'adherence', 'between', count(*) FROM weekly_training
              WHERE adherence NOT BETWEEN 0 AND 1
)
SELECT table_name, column_name, check_kind,
       if(check_kind = 'not_null' AND column_name IN ('reps', 'duration_min'), 'warn', 'error') AS severity,
       failures, if(failures = 0, 'pass', severity) AS status
FROM counted
