-- What extraction reads back from the exported watch notes.
WITH exported AS (
    SELECT person_id, note_path, note_text FROM watch_note_export
)
SELECT * FROM (
    WITH journal_notes AS (SELECT * FROM exported)
    SELECT person_id, date, sleep_h, resting_hr, steps, cardio_min
    FROM (${staged_health})
    LEFT JOIN (${daily_cardio}) USING (person_id, date)
)
