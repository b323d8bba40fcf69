-- What each of the six raw tables holds for each person with a journal.
WITH raw_rows AS (
    SELECT person_id, if(folder = 'Days', 'checkins', 'health') AS raw_table, date,
           count(entry_value) FILTER (
               entry_key = 'sleep_h'
               OR (folder = 'Days' AND entry_key IN ('energy', 'mood', 'gut'))
               OR (folder = 'Health' AND entry_key IN ('resting_hr', 'steps'))
           ) > 0 AS filled
    FROM dated_note_values
    WHERE folder != 'Workouts'
    GROUP BY person_id, folder, file, date
    UNION ALL
    SELECT person_id, 'sets', date, reps IS NOT NULL FROM staged_sets
    UNION ALL
    SELECT person_id, 'workouts', date, list_count([duration_min, distance_km, kcal]) > 0 FROM staged_workouts
    UNION ALL
    SELECT person_id, 'plan', NULL, list_count([monday, tuesday, wednesday, thursday, friday, saturday, sunday]) > 0
    FROM current_settings
    UNION ALL
    SELECT person_id, 'goals', NULL, list_count([kcal_training, protein_training, kcal_rest, protein_rest]) > 0
    FROM current_settings
), expected AS (
    SELECT person_id, unnest(['checkins', 'health', 'sets', 'workouts', 'plan', 'goals']) AS raw_table
    FROM current_settings
)
SELECT person_id, raw_table, count(filled) AS row_count, count(*) FILTER (filled) AS filled_rows,
       min(date) AS first_date, max(date) AS last_date
FROM expected
LEFT JOIN raw_rows USING (person_id, raw_table)
GROUP BY ALL
