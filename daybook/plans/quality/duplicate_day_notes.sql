-- The dates with several day notes or several watch notes.
SELECT person_id, folder, date, count(*) AS notes, count(DISTINCT note_text) AS distinct_texts,
       min(file) AS first_file, max(file) AS last_file
FROM dated_notes
WHERE folder IN ('Days', 'Health')
GROUP BY ALL
HAVING notes > 1
