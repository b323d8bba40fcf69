-- The days with a late sample, as exported without and with their late samples.
WITH on_time AS (
    SELECT * EXCLUDE (date, whole_minutes, is_late) FROM watch_samples WHERE NOT is_late
), first_export AS (
    WITH wearable_samples AS (SELECT * FROM on_time)
    SELECT *, true AS written FROM (${watch_note_readings})
)
SELECT person_id, date, earlier.written IS TRUE AS had_note,
       earlier.sleep_h AS old_sleep_h, later.sleep_h AS new_sleep_h,
       earlier.resting_hr AS old_resting_hr, later.resting_hr AS new_resting_hr,
       earlier.steps AS old_steps, later.steps AS new_steps,
       earlier.cardio_min AS old_cardio_min, later.cardio_min AS new_cardio_min
FROM watch_note_readings AS later
JOIN (SELECT DISTINCT person_id, date FROM watch_samples WHERE is_late) USING (person_id, date)
LEFT JOIN first_export AS earlier USING (person_id, date)
