-- The unknown codes in the sample and food feeds.
WITH unknown(table_name, column_name, bad_value, id, person_id) AS (
    SELECT 'wearable_samples', 'source_name', source_name, sample_id, person_id FROM wearable_samples
    WHERE source_name NOT IN ('watch', 'phone', 'ring')
    UNION
    SELECT 'wearable_samples', 'sample_type', sample_type, sample_id, person_id FROM wearable_samples
    WHERE sample_type NOT IN ('sleep', 'steps', 'resting_hr', 'heart_rate', 'workout')
    UNION
    SELECT 'wearable_samples', 'sample_label', sample_label, sample_id, person_id FROM wearable_samples
    WHERE sample_type = 'sleep' AND sample_label NOT IN ('Core', 'Deep', 'REM', 'Asleep', 'Awake', 'In Bed')
    UNION
    SELECT 'food_entries', 'meal', meal, entry_id, person_id FROM food_entries
    WHERE meal NOT IN ('breakfast', 'lunch', 'dinner', 'snack')
)
SELECT table_name, column_name, bad_value, count(*) AS occurrences, count(DISTINCT person_id) AS people
FROM unknown
GROUP BY ALL
