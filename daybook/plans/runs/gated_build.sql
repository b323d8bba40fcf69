-- A build without the people who have errors, then one with everyone.
WITH offenders AS (
    SELECT person_id FROM input_offences WHERE severity = 'error'
), fact_rows AS (
    SELECT 'daily_facts' AS fact_table, person_id FROM daily_facts
    UNION ALL SELECT 'exercise_sessions', person_id FROM exercise_sessions
    UNION ALL SELECT 'weekly_training', person_id FROM weekly_training
), sizes AS (
    SELECT fact_table, count(*) AS of_everyone,
           count(*) FILTER (person_id NOT IN (SELECT person_id FROM offenders)) AS of_the_rest
    FROM fact_rows
    GROUP BY fact_table
), tripped AS (
    SELECT table_name, column_name, severity,
           min(if(person_id IN (SELECT person_id FROM offenders), 2, 1)) AS first_build
    FROM input_offences
    GROUP BY table_name, column_name, severity
), builds AS (
    SELECT build_number, fact_table, count(*) FILTER (severity = 'error') AS failed_checks,
           count(*) FILTER (severity = 'warn') AS warned_checks
    FROM (
        SELECT build_number, unnest(['daily_facts', 'exercise_sessions', 'weekly_training']) AS fact_table
        FROM (VALUES (1), (2)) AS numbers(build_number)
    )
    LEFT JOIN tripped
           ON first_build <= build_number AND (fact_table != 'exercise_sessions' OR table_name = 'staged_sets')
    GROUP BY ALL
)
SELECT builds.*, if(failed_checks > 0, 'blocked', 'published') AS status,
       ifnull(if(build_number = 2 AND failed_checks = 0, of_everyone, of_the_rest), 0) AS stored_rows
FROM builds
LEFT JOIN sizes USING (fact_table)
