-- The figures of each watch note.
SELECT person_id, file, date,
       max(local_number) FILTER (entry_key = 'sleep_h') AS sleep_h,
       max(local_number) FILTER (entry_key = 'resting_hr') AS resting_hr,
       max(grouped_count) FILTER (entry_key = 'steps') AS steps
FROM dated_note_values
WHERE folder = 'Health'
GROUP BY ALL
