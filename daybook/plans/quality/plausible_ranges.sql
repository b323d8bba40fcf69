-- The plausible values of the staged columns, bounds included.
SELECT * FROM (VALUES
    ('staged_checkins', 'energy', 1, 5),
    ('staged_checkins', 'mood', 1, 5),
    ('staged_checkins', 'gut', 1, 5),
    ('staged_sets', 'reps', 1, 100),
    ('staged_sets', 'weight_kg', 0, 400),
    ('staged_health', 'sleep_h', 0, 16),
    ('staged_health', 'resting_hr', 30, 120),
    ('staged_health', 'steps', 0, 100000),
    ('staged_workouts', 'duration_min', 1, 600),
    ('staged_workouts', 'distance_km', 0, 300),
    ('staged_workouts', 'kcal', 0, 5000),
    ('staged_goals', 'kcal_training', 800, 6000),
    ('staged_goals', 'kcal_rest', 800, 6000),
    ('staged_goals', 'protein_training', 0, 400),
    ('staged_goals', 'protein_rest', 0, 400)
) AS ranges(table_name, column_name, low, high)
