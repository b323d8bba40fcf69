-- The front-matter values that are read as numbers but are none.
SELECT person_id, note_path, entry_key, entry_value
FROM dated_note_values
WHERE entry_value IS NOT NULL
  AND CASE WHEN folder = 'Days' AND entry_key IN ('energy', 'mood', 'gut', 'sleep_h') THEN plain_number IS NULL
           WHEN folder = 'Health' AND entry_key IN ('sleep_h', 'resting_hr') THEN local_number IS NULL
           WHEN folder = 'Health' AND entry_key = 'steps' THEN grouped_count IS NULL END
UNION ALL
SELECT person_id, note_path, entry_key, entry_value
FROM front_matter_numbers
WHERE note_path = 'Goals.md' AND regexp_full_match(entry_key, '(kcal|protein)_(training|rest)')
  AND entry_value IS NOT NULL AND try_cast(round(plain_number) AS INTEGER) IS NULL
