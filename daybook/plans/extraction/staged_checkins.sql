-- The ratings and typed sleep of each day note.
SELECT person_id, file, date,
       max(plain_number) FILTER (entry_key = 'energy') AS energy,
       max(plain_number) FILTER (entry_key = 'mood') AS mood,
       max(plain_number) FILTER (entry_key = 'gut') AS gut,
       max(plain_number) FILTER (entry_key = 'sleep_h') AS sleep_h_manual
FROM dated_note_values
WHERE folder = 'Days'
GROUP BY ALL
