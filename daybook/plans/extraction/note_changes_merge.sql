-- The newest state of each file, unless that is a deletion.
WITH candidates AS (
    SELECT person_id, note_path, saved_at, note_text, change_id FROM note_changes
    UNION ALL
    SELECT person_id, note_path, saved_at, note_text, NULL FROM journal_notes
)
SELECT * FROM candidates
QUALIFY row_number() OVER (PARTITION BY person_id, note_path ORDER BY saved_at DESC, change_id DESC NULLS LAST) = 1
    AND note_text IS NOT NULL
