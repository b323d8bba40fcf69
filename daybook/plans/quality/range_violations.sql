-- The staged values outside their plausible ranges.
WITH measured AS (
    SELECT person_id, 'staged_checkins' AS table_name, unnest(['energy', 'mood', 'gut']) AS column_name,
           date, file, unnest([energy, mood, gut]) AS bad_value
    FROM staged_checkins
    UNION ALL
    SELECT person_id, 'staged_sets', unnest(['reps', 'weight_kg']), date, file, unnest([reps, weight_kg])
    FROM staged_sets
    UNION ALL
    SELECT person_id, 'staged_health', unnest(['sleep_h', 'resting_hr', 'steps']),
           date, file, unnest([sleep_h, resting_hr, steps])
    FROM staged_health
    UNION ALL
    SELECT person_id, 'staged_workouts', unnest(['duration_min', 'distance_km', 'kcal']),
           date, file, unnest([duration_min, distance_km, kcal])
    FROM staged_workouts
    UNION ALL
    SELECT person_id, 'staged_goals', unnest(['kcal_training', 'protein_training', 'kcal_rest', 'protein_rest']),
           version_from::DATE, 'Goals.md', unnest([kcal_training, protein_training, kcal_rest, protein_rest])
    FROM staged_goals
)
SELECT measured.*
FROM measured
JOIN plausible_ranges USING (table_name, column_name)
WHERE bad_value NOT BETWEEN low AND high
