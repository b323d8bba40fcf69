-- The Markdown files directly in a dated folder whose name starts with a real date.
SELECT person_id, folder, file, date, regexp_replace(note_text, '\r\n?', chr(10), 'g') AS note_text
FROM (
    SELECT *,
           split_part(note_path, '/', 1) AS folder,
           split_part(note_path, '/', 2) AS file,
           try_cast(left(split_part(note_path, '/', 2), 10) AS DATE) AS date
    FROM journal_notes
    WHERE regexp_full_match(note_path, '(Days|Workouts|Health)/\d{4}-\d{2}-\d{2}[^/]*\.md')
)
WHERE date >= DATE '0001-01-01'
