-- The dated notes that were saved within a month of their day, if that day is put in another year.
WITH saved AS (
    SELECT note.person_id, note_path, date, saved_at::DATE AS saved_on,
           round((saved_on - date) / 365.2425)::INTEGER AS years
    FROM dated_notes AS note
    JOIN journal_notes AS stored ON stored.person_id = note.person_id AND note_path = folder || '/' || file
)
SELECT person_id, note_path, date, saved_on, (date + to_years(years))::DATE AS likely_date
FROM saved
WHERE years != 0 AND abs(saved_on - likely_date) <= 31
