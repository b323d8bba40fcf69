-- The published days after the watch's finished days were exported over the journals' own watch notes.
WITH due AS (
    SELECT wearable_samples.* FROM run_clock, wearable_samples
    WHERE synced_at <= run_at - INTERVAL 30 MINUTE AND end_ts::DATE < today
), exported AS (
    WITH wearable_samples AS (SELECT * FROM due)
    SELECT * FROM (${watch_note_export})
), merged AS (
    SELECT person_id, note_path, saved_at, coalesce(exported.note_text, journal_notes.note_text) AS note_text,
           date AS exported_day, if(saved_at IS NULL, 'added', 'replaced') AS effect
    FROM journal_notes
    FULL JOIN exported USING (person_id, note_path)
), published AS (
    WITH journal_notes AS (SELECT person_id, note_path, saved_at, note_text FROM merged)
    SELECT * FROM (${daily_facts})
    WHERE person_id NOT IN (SELECT person_id FROM (${input_offences}) WHERE severity = 'error')
)
SELECT published.person_id, date, ifnull(effect, 'none') AS watch_note, plan_status, food_status,
       sleep_h, resting_hr, steps, cardio_min, cardio_km, workout_kcal
FROM published
LEFT JOIN merged ON merged.person_id = published.person_id AND exported_day = date
